"""Typed account rows from raw export lines.

Exports arrive as text files; the line table holds ``(file_name, line_no,
line)``.  Every line is parsed on its own with built-in string functions
(no Python in the hot path), so parsing is a single narrow stage that works
the same on a batch table and on a stream of newly landed files.

Line rules:

* a leading byte-order mark and a trailing carriage return are dropped;
* a line equal to the header after removing spaces (any case) is a header;
* empty or all-space lines are blank;
* fields are split on commas, trimmed of spaces, then of one pair of
  surrounding double quotes;
* empty, ``NA``, ``null``, ``?`` and ``n/a`` (any case) mean NULL.

Most lines hold nothing but short integers and empty fields.  One pattern tells
them apart, and Spark's own delimited-text parser reads them several times as fast
as the field-by-field rules, which are left for the other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Field texts that stand for a missing value, compared in lower case.
NULL_TOKENS = ["", "na", "null", "?", "n/a"]

INTEGER_TEXT = r"^[+-]?[0-9]+$"
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def normalised_line(column: str = "line") -> Column:
    """The line without a leading byte-order mark or trailing carriage return."""
    no_mark = F.regexp_replace(F.col(column), "^\ufeff", "")
    return F.regexp_replace(no_mark, "\r$", "")


def header_key(line: Column) -> Column:
    """Comparison form of a header: spaces removed, upper case."""
    return F.upper(F.regexp_replace(line, " ", ""))


def clean_field(field: Column) -> Column:
    """A field trimmed of spaces, then of one pair of surrounding quotes."""
    t = F.trim(field)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def is_null_token(field: Column) -> Column:
    return F.lower(field).isin(NULL_TOKENS)


def split_plain(lines: DataFrame, schema: StructType, required: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(plain, others)``: lines with an integer that surely fits, or nothing,
    in each field of ``schema``, as columns ``file_name``, ``line_no``,
    ``line`` and the schema's; and all other lines as they were.

    The field ``required`` must not be empty.
    """
    digits = {LongType: 18, IntegerType: 9}
    number = lambda f: f"[+-]?[0-9]{{1,{digits[type(f.dataType)]}}}+"
    fields = [number(f) if f.name == required or len(schema) == 1 else f"(?:{number(f)})?+" for f in schema.fields]
    is_plain = F.coalesce(normalised_line().rlike(f"^{','.join(fields)}\\z"), F.lit(False))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    plain = lines.where(is_plain).select("file_name", "line_no", "line", F.from_csv(normalised_line(), columns).alias("_row"))
    return plain.select("file_name", "line_no", "line", "_row.*"), lines.where(~is_plain)


def classify_lines(lines: DataFrame, header: list[str], width: int | None = None) -> DataFrame:
    """Add ``_text`` (normalised line), ``_kind`` ('header', 'blank' or 'data'),
    ``_n`` (number of fields) and ``_f0``.. (the first ``width`` fields, NULL
    when missing) to a line table.

    Fields are materialised as columns in their own projection, so the
    per-field checks that follow reuse them instead of re-splitting the line.
    """
    width = len(header) if width is None else width
    key = ",".join(h.upper() for h in header)
    text = lines.withColumn("_text", normalised_line())
    kind = (F.when(F.trim(F.col("_text")) == "", F.lit("blank"))
            .when(header_key(F.col("_text")) == F.lit(key), F.lit("header"))
            .otherwise(F.lit("data")))
    split = text.select("*", kind.alias("_kind"), F.split(F.col("_text"), ",", -1).alias("_parts"))
    return split.select(
        *[c for c in split.columns if c != "_parts"],
        F.size("_parts").alias("_n"),
        *[clean_field(F.try_element_at(F.col("_parts"), F.lit(i + 1))).alias(f"_f{i}")
          for i in range(width)],
    )


def _field(i: int) -> Column:
    return F.col(f"_f{i}")


def lenient_value(i: int, data_type) -> Column:
    """A field as ``data_type`` when it is a plain signed integer that fits,
    NULL for anything else (missing field, NULL token, decimal, junk)."""
    f = _field(i)
    return F.when(f.rlike(INTEGER_TEXT), f.try_cast(data_type))


def strict_value(i: int, data_type) -> tuple[Column, Column]:
    """``(value, valid)`` of a field: NULL tokens are valid NULLs; integers and
    whole decimals such as ``50000.00`` are valid when they fit the type."""
    f = _field(i)
    digits = F.substring_index(f, ".", 1)
    number = F.when(f.rlike(WHOLE_NUMBER_TEXT), digits.try_cast(data_type))
    value = F.when(is_null_token(f), F.lit(None).cast(data_type)).otherwise(number)
    valid = is_null_token(f) | number.isNotNull()
    return value, valid


def read_lines_lenient(lines: DataFrame, schema: StructType) -> DataFrame:
    """Every data line as one row of ``schema`` by position, bad fields NULL.

    Line 1 of each file is its header and is skipped, as are blank lines and
    later repeats of the header.  Missing trailing fields are NULL and extra
    fields are ignored, so no data line is ever dropped.
    """
    names = [f.name for f in schema.fields]
    plain, others = split_plain(lines.where("line_no != 1"), schema)
    data = classify_lines(others, names).where(F.col("_kind") == "data")
    return plain.drop("line").unionByName(data.select(
        "file_name", "line_no",
        *[lenient_value(i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    ))


def parse_lines(lines: DataFrame, schema: StructType, key: str = "ID") -> DataFrame:
    """Parse every non-header, non-blank line: ``(file_name, line_no, line,
    reason, *schema)``, where ``reason`` is NULL for a good line.

    A line is good when it has exactly as many fields as the schema, every
    field is valid and ``key`` is non-NULL.
    """
    names = [f.name for f in schema.fields]
    width = len(names)
    plain, others = split_plain(lines, schema, key)
    c = classify_lines(others, names).where(F.col("_kind") == "data")
    parsed = []
    checks = []
    key_value = None
    for i, f in enumerate(schema.fields):
        value, valid = strict_value(i, f.dataType)
        parsed.append(value.alias(f.name))
        checks.append(F.when(~valid, F.lit(f.name)))
        if f.name == key:
            key_value = value
    n_fields = F.col("_n")
    bad_columns = F.array_compact(F.array(*checks))
    reason = (F.when(n_fields != width,
                     F.format_string(f"expected {width} fields, found %d", n_fields))
              .when(F.size(bad_columns) > 0,
                    F.concat(F.lit("invalid value in "), F.array_join(bad_columns, ", ")))
              .when(key_value.isNull(), F.lit(f"missing {key}")))
    return (plain.select("file_name", "line_no", "line", F.lit(None).cast("string").alias("reason"), *names)
            .unionByName(c.select("file_name", "line_no", "line", reason.alias("reason"), *parsed)))


def split_parsed(parsed: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)`` from :func:`parse_lines` output."""
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[f.name for f in schema.fields])
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def parse_lines_strict(lines: DataFrame, schema: StructType, key: str = "ID") -> tuple[DataFrame, DataFrame]:
    """Split export lines into typed rows and a quarantine.

    Returns ``(good, quarantined)``: good lines give ``(file_name, line_no,
    *schema)``; every other non-header, non-blank line goes to quarantine as
    ``(file_name, line_no, line, reason)``.
    """
    return split_parsed(parse_lines(lines, schema, key), schema)


_TYPE_RANK = ["INT", "BIGINT", "DOUBLE", "STRING"]


def infer_line_schema(lines: DataFrame, header: list[str]) -> DataFrame:
    """Narrowest type per header position over all data lines, in one pass.

    Only lines with exactly as many fields as the header count; NULL tokens
    are ignored.  Each position's type is the widest of its values' types in
    the order INT, BIGINT, DOUBLE, STRING; a position with no value is
    STRING.  The whole job is one aggregate with map-side partial maxima.
    """
    width = len(header)
    integers = StructType([StructField(f"_r{i}", IntegerType()) for i in range(width)])
    plain, others = split_plain(lines.where("line_no != 1"), integers)
    c = classify_lines(others, header)
    data = c.where((F.col("_kind") == "data") & (F.col("_n") == width))
    ranks = []
    for i in range(width):
        f = _field(i)
        rank = (F.when(is_null_token(f), F.lit(None))
                .when(f.rlike(INTEGER_TEXT) & f.try_cast(IntegerType()).isNotNull(), F.lit(0))
                .when(f.rlike(INTEGER_TEXT) & f.try_cast(LongType()).isNotNull(), F.lit(1))
                .when(f.rlike(DECIMAL_TEXT), F.lit(2))
                .otherwise(F.lit(3)))
        ranks.append(F.max(rank).alias(f"_r{i}"))
    # Every value of a plain line has the first rank.
    first = plain.agg(*[F.max(F.when(F.col(f"_r{i}").isNotNull(), 0)).alias(f"_r{i}") for i in range(width)])
    row = first.unionByName(data.agg(*ranks)).agg(*[F.max(f"_r{i}").alias(f"_r{i}") for i in range(width)])
    names = F.array(*[F.lit(t) for t in _TYPE_RANK])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"),
                 F.lit(h.replace(" ", "").upper()).alias("column_name"),
                 F.coalesce(F.element_at(names, F.col(f"_r{i}") + 1), F.lit("STRING")).alias("data_type"),
                 F.lit(True).alias("nullable"))
        for i, h in enumerate(header)
    ])))


def first_header(lines: DataFrame) -> list[str]:
    """Column names of the header line of the first file (by name).

    Reads one value: the line 1 with the smallest file name.
    """
    row = (lines.where(F.col("line_no") == 1)
           .agg(F.min_by(normalised_line(), F.col("file_name")).alias("h"))
           .first())
    if row is None or row["h"] is None:
        raise ValueError("no header line found")
    return [h.strip().upper() for h in row["h"].replace(" ", "").split(",")]
