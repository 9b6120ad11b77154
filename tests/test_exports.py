"""Export-line parsing checked against a plain-Python reading of the rules,
on the shipped line tables and on made-up lines covering every oddity."""

from __future__ import annotations

import re

import pytest

from riskframe.jobs import ingest
from riskframe.jobs.accounts import ACCOUNT_SCHEMA
from riskframe.schema import ACCOUNT_COLUMNS
from riskframe.session import read_table
from riskframe.sources import export_lines
from tests.conftest import data_dir

HEADER = ",".join(ACCOUNT_COLUMNS)
NULLS = {"", "na", "null", "?", "n/a"}
INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)


def _prepare(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _fields(line):
    out = []
    for f in line.split(","):
        f = f.strip(" ")
        m = re.fullmatch(r'"(.*)"', f)
        out.append(m.group(1) if m else f)
    return out


def _kind(line):
    if line.strip(" ") == "":
        return "blank"
    if line.replace(" ", "").upper() == HEADER:
        return "header"
    return "data"


def _fits(text, rng):
    v = int(text)
    return v if rng[0] <= v <= rng[1] else None


def brute_strict(rows):
    good, bad = {}, set()
    for file_name, line_no, raw in rows:
        line = _prepare(raw)
        if _kind(line) != "data":
            continue
        fs = _fields(line)
        values, ok = [], len(fs) == len(ACCOUNT_COLUMNS)
        for i, f in enumerate(fs[: len(ACCOUNT_COLUMNS)]):
            rng = LONG_RANGE if i == 0 else INT_RANGE
            if f.lower() in NULLS:
                values.append(None)
            elif re.fullmatch(r"[+-]?[0-9]+(\.0*)?", f) and _fits(f.split(".")[0], rng) is not None:
                values.append(_fits(f.split(".")[0], rng))
            else:
                ok = False
                values.append(None)
        if ok and values[0] is not None:
            good[(file_name, line_no)] = tuple(values)
        else:
            bad.add((file_name, line_no))
    return good, bad


def brute_lenient(rows):
    out = {}
    for file_name, line_no, raw in rows:
        line = _prepare(raw)
        if line_no == 1 or _kind(line) != "data":
            continue
        fs = _fields(line)
        values = []
        for i in range(len(ACCOUNT_COLUMNS)):
            f = fs[i] if i < len(fs) else None
            rng = LONG_RANGE if i == 0 else INT_RANGE
            ok = f is not None and re.fullmatch(r"[+-]?[0-9]+", f)
            values.append(_fits(f, rng) if ok else None)
        out[(file_name, line_no)] = tuple(values)
    return out


def brute_types(rows):
    ranks = [None] * len(ACCOUNT_COLUMNS)
    for _file, line_no, raw in rows:
        line = _prepare(raw)
        if line_no == 1 or _kind(line) != "data":
            continue
        fs = _fields(line)
        if len(fs) != len(ACCOUNT_COLUMNS):
            continue
        for i, f in enumerate(fs):
            if f.lower() in NULLS:
                continue
            if re.fullmatch(r"[+-]?[0-9]+", f) and _fits(f, INT_RANGE) is not None:
                r = 0
            elif re.fullmatch(r"[+-]?[0-9]+", f) and _fits(f, LONG_RANGE) is not None:
                r = 1
            elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", f):
                r = 2
            else:
                r = 3
            ranks[i] = r if ranks[i] is None else max(ranks[i], r)
    names = ["INT", "BIGINT", "DOUBLE", "STRING"]
    return [names[r] if r is not None else "STRING" for r in ranks]


def _made_up_lines(spark):
    # Made-up export lines for the test, one per oddity.
    good = "7,50000,1,2,1,30," + ",".join(["0"] * 18) + ",1"
    rows = [
        ("f1.csv", 1, "﻿" + HEADER.lower().replace(",", ", ") + "\r"),
        ("f1.csv", 2, good + "\r"),
        ("f1.csv", 3, '"8", 60000 ,"2",NA,null,?,n/a,' + ",".join(["1"] * 17) + ",0"),
        ("f1.csv", 4, "9,50000.00,1,2,1,30," + ",".join(["0"] * 18) + ",1"),
        ("f1.csv", 5, "10,#VALUE!,1,2,1,30," + ",".join(["0"] * 18) + ",1"),
        ("f1.csv", 6, "11,1,2"),
        ("f1.csv", 7, good + ",extra,fields"),
        ("f1.csv", 8, "   "),
        ("f1.csv", 9, ""),
        ("f1.csv", 10, HEADER),
        ("f1.csv", 11, "é€中" * 2000),
        ("f1.csv", 12, ",50000,1,2,1,30," + ",".join(["0"] * 18) + ",1"),
        ("f1.csv", 13, "12,99999999999,1,2,1,30," + ",".join(["0"] * 18) + ",1"),
        ("f1.csv", 14, "+13,-5,1,2,1,30," + ",".join(["0"] * 18) + ",1"),
        ("f2.csv", 1, "x"),
        ("f2.csv", 2, "14,1.5,1,2,1,30," + ",".join(["0"] * 18) + ",1"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _frames(spark):
    out = {"made_up": _made_up_lines(spark)}
    for folder in ["sf0.001", "odd"]:
        out[folder] = read_table(spark, data_dir(folder), "account_lines")
    return out


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_strict_parse_matches_rules(spark, source):
    lines = _frames(spark)[source]
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    want_good, want_bad = brute_strict(rows)
    good, bad = export_lines.parse_lines_strict(lines, ACCOUNT_SCHEMA)
    got_good = {(r["file_name"], r["line_no"]): tuple(r[c] for c in ACCOUNT_COLUMNS) for r in good.collect()}
    got_bad = {(r["file_name"], r["line_no"]) for r in bad.collect()}
    assert got_good == want_good
    assert got_bad == want_bad
    assert all(r["reason"] for r in bad.collect())


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_lenient_read_matches_rules(spark, source):
    lines = _frames(spark)[source]
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    got = export_lines.read_lines_lenient(lines, ACCOUNT_SCHEMA)
    assert {(r["file_name"], r["line_no"]): tuple(r[c] for c in ACCOUNT_COLUMNS)
            for r in got.collect()} == brute_lenient(rows)


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_type_inference_matches_rules(spark, source):
    lines = _frames(spark)[source]
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    got = export_lines.infer_line_schema(lines, ACCOUNT_COLUMNS).orderBy("position").collect()
    assert [r["data_type"] for r in got] == brute_types(rows)
    assert [r["column_name"] for r in got] == ACCOUNT_COLUMNS
    assert all(r["nullable"] for r in got)


def test_infer_schema_job_reads_header_names(spark):
    got = ingest.infer_schema(spark, data_dir("sf0.001")).orderBy("position").collect()
    assert [r["column_name"] for r in got] == ACCOUNT_COLUMNS


def test_ingest_job_writes_typed_rows(spark):
    out = ingest.ingest_account_exports(spark, data_dir("odd"))
    assert out.columns == ["file_name", "line_no"] + ACCOUNT_COLUMNS
    assert out.where("ID IS NULL").count() == 0
