"""Delimited text files: write with a header, read with a declared schema or
with column types inferred from every row.

Values may contain separators, quotes and line breaks: such values are quoted,
and a quote inside them is doubled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskframe.sources.export_lines import DECIMAL_TEXT, INTEGER_TEXT

# A quoted value may span lines, so a file is read by one task; long tables are written as several files.
ROWS_PER_FILE = 1_000_000

# Types that a column can be inferred as, narrowest first within numbers and within times.
TYPES = ["INT", "BIGINT", "DOUBLE", "DATE", "TIMESTAMP", "STRING"]

DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
NOT_FINITE = ["NaN", "Infinity", "-Infinity"]


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None) -> DataFrame:
    """Scan delimited text with a header, as ``schema`` or, without one, with
    the types of :func:`infer_types`."""
    reader = (spark.read.option("sep", sep).option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        return reader.schema(schema).csv(path)
    text = reader.csv(path)
    return as_types(text, infer_types(text))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with one header line per file, NULL as an
    empty field, replacing whatever the folder held."""
    (df.write.mode("overwrite").option("sep", sep).option("header", True).option("nullValue", "").option("escape", '"')
     .option("quoteAll", any(isinstance(f.dataType, StringType) for f in df.schema.fields))
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))


def _present(name: str) -> Column:
    """The trimmed value; NULL if nothing is left of it."""
    return F.nullif(F.trim(F.col(f"`{name}`")), F.lit(""))


def infer_types(text: DataFrame) -> list[str]:
    """For each text column the first of :data:`TYPES` that holds every value.

    Spaces around a value don't matter, empty values hold nothing, and a column without
    values is STRING.  Every value is sorted into the narrowest type that
    holds it; one aggregate then collects the types that occur in each column, as bits that
    merge in any order.
    """
    if not text.columns:
        return []

    def narrowest(v: Column) -> Column:
        bit = lambda name: F.lit(1 << TYPES.index(name))
        # A cast that fails is far slower than a pattern, so patterns come first, and long keys are not tried as INT.
        long = v.try_cast("bigint")
        whole = F.when(long.between(-2**31, 2**31 - 1), bit("INT")).when(long.isNotNull(), bit("BIGINT"))
        # Only times hold a colon, and all of them do: neither they nor other values are tried against the rest.
        time = F.when(v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp").isNotNull(), bit("TIMESTAMP"))
        return (F.when(v.isNull(), 0)
                .when(v.contains(":"), time.otherwise(bit("STRING")))
                .when(v.rlike(INTEGER_TEXT), whole.otherwise(bit("DOUBLE")))
                .when(v.rlike(DATE_TEXT) & v.try_cast("date").isNotNull(), bit("DATE"))
                .when(v.rlike(DECIMAL_TEXT) | v.isin(NOT_FINITE), bit("DOUBLE"))
                .otherwise(bit("STRING")))

    # One row per value keeps the generated code short, however many columns there are.
    values = text.select(F.posexplode(F.array(*[_present(c) for c in text.columns])).alias("column", "value"))
    found = values.groupBy("column").agg(F.bit_or(narrowest(F.col("value"))).alias("bits"))
    bits = {r["column"]: r["bits"] for r in found.collect()}
    return [_holds_all(bits.get(i, 0)) for i in range(len(text.columns))]


def _holds_all(bits: int) -> str:
    """The narrowest type that holds values of all types in ``bits``."""
    found = [i for i in range(len(TYPES)) if bits >> i & 1]
    numbers = TYPES.index("DOUBLE")
    if not found or found[0] <= numbers < found[-1]:
        return "STRING"
    return TYPES[found[-1]]


def as_types(text: DataFrame, types: list[str]) -> DataFrame:
    """Text columns as the given types.  Text keeps its spaces, but is NULL if it holds nothing else."""
    return text.select(*[
        (F.when(_present(c).isNotNull(), F.col(f"`{c}`")) if t == "STRING" else _present(c).cast(t)).alias(c)
        for c, t in zip(text.columns, types)])


def loaded_columns(df: DataFrame, table_name: str) -> DataFrame:
    """What was loaded, one row per column: ``(table_name, position, column_name, data_type, n_values)``."""
    names = {"int": "INT", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE", "timestamp": "TIMESTAMP", "string": "STRING"}
    counts = df.agg(*[F.count(f"`{c}`").alias(f"_n{i}") for i, c in enumerate(df.columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(names[f.dataType.simpleString()]).alias("data_type"), F.col(f"_n{i}").alias("n_values"))
        for i, f in enumerate(df.schema.fields)])))


def load_inferred(tables: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write tables as delimited files and load them from these files alone.

    Returns the loaded tables by name and a report of their columns.
    """
    loaded = {}
    for name, table in tables.items():
        write_csv(table, f"{folder}/{name}")
        loaded[name] = read_csv(table.sparkSession, f"{folder}/{name}")
    return loaded, reduce(DataFrame.unionByName, [loaded_columns(df, name) for name, df in loaded.items()])


def roundtrip_csv(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` as delimited text to ``path`` and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema=schema).select(
        *[F.col(f.name) for f in schema.fields])
