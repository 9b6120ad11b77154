"""Delimited files: exact round trips, and column types that hold every value."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import ingest
from riskframe.session import read_table
from riskframe.sources import delimited
from tests.conftest import data_dir


def load(spark, rows, schema, parts=3):
    folder = tempfile.mkdtemp(prefix="delimited-")
    delimited.write_csv(spark.createDataFrame(rows, schema).repartition(parts), folder)
    return delimited.read_csv(spark, folder)


@pytest.mark.parametrize("values,kind", [
    (["1", " 2 ", None, "", "   ", "-3"], "int"), (["1", "2147483648"], "bigint"), (["1", "9223372036854775808"], "double"),
    (["1", ".5", "-1.5e-3", "NaN"], "double"), (["2005.10", "2005.11 "], "double"), (["2005-01-02", " 2005-1-3"], "date"),
    (["2005-01-02", "2005-01-02 10:30:00.123456"], "timestamp"), (["2005-02-30"], "string"), (["2005-01-02", "7"], "string"),
    (["1", "x"], "string"), (["10:30"], "string"), (["5d"], "string"), (["0x1F"], "string"), ([None, " ", ""], "string"), ([], "string")])
def test_the_type_that_holds_every_value(spark, values, kind):
    found = load(spark, [(i, v) for i, v in enumerate(values)], "i int, v string")
    assert dict(found.dtypes)["v"] == kind
    assert found.where("v IS NOT NULL").count() == sum(bool((v or "").strip(" ")) for v in values)


def test_long_keys_are_told_from_int_without_failed_casts(spark):
    found = load(spark, [(2**31 - 1, 2**31, -2**31, -2**31 - 1)], "a bigint, b bigint, c bigint, d bigint")
    assert [kind for _, kind in found.dtypes] == ["int", "bigint", "int", "bigint"]

    def seconds(first):
        keys = spark.range(first, first + 4_000_000, numPartitions=4).select(F.col("id").cast("string").alias("key"))
        start = time.perf_counter()
        delimited.infer_types(keys)
        return time.perf_counter() - start

    seconds(0)
    assert min(seconds(10**10) for _ in range(2)) < 2.5 * min(seconds(10**8) for _ in range(2))


def test_text_with_separators_quotes_and_line_breaks(spark):
    texts = ['a,b', 'say "hi"', '"', '""', 'two\nlines', 'a\\"b', "\\", ' spaces around ', 'tab\there', "é,\n\"ß\"\n", "#no comment", "x\n\n\ny"]
    rows = [(i, text, i / 3, dt.datetime(2005, 1, 1, 2, 3, 4, 5 + i)) for i, text in enumerate(texts)]
    found = load(spark, rows, "i int, `some text` string, d double, t timestamp")
    assert found.dtypes == [("i", "int"), ("some text", "string"), ("d", "double"), ("t", "timestamp")]
    assert sorted(map(tuple, found.collect())) == rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_table_comes_back_from_its_files(spark, folder):
    tables = data_dir(folder)
    report = {(r.table_name, r.column_name): r for r in ingest.load_inferred_csv(spark, tables).collect()}
    assert len(report) == sum(len(read_table(spark, tables, name).columns) for name in ingest.DELIMITED_TABLES)
    for name in ingest.DELIMITED_TABLES:
        table = read_table(spark, tables, name)
        for i, field in enumerate(table.schema.fields, 1):
            row = report[name, field.name]
            present = F.trim(F.col(field.name).cast("string")) != ""
            assert (row.position, row.n_values) == (i, table.where(present).count())
            if field.dataType.simpleString() in ("double", "date", "timestamp"):
                assert row.data_type == field.dataType.simpleString().upper()
    assert report["score_log", "model_version"].data_type == "DOUBLE"
    again = delimited.load_inferred({"score_log": read_table(spark, tables, "score_log")}, tempfile.mkdtemp(prefix="delimited-"))[0]
    same = lambda df: sorted(map(str, df.drop("model_version").withColumn("score_id", F.col("score_id").cast("bigint"))
                                 .withColumn("ID", F.col("ID").cast("bigint")).collect()))
    assert same(again["score_log"]) == same(read_table(spark, tables, "score_log"))
