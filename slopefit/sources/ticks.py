"""Raw tick lines to typed fields.

A data line reads ``yyyyMMdd HHmmssSSS,v1,v2,...``: a local date-time, then
numbers. Everything here is built from Spark SQL string, array and datetime
functions, so parsing runs inside whole-stage codegen on the executors.

The rules, shared by every job that reads tick text:

* A line whose first character is ``#`` is a comment. An indented ``#`` line
  is not.
* Trailing commas are removed, then the line is split on ``,``; an empty line
  has one field. White space (characters up to U+0020) around a field is
  ignored.
* Field 0 must be exactly eight digits, a space and nine digits, naming a real
  local date-time (no day 32, month 13 or day 00).
* Value fields must be plain decimals: sign, digits, point and exponent; no
  quotes, NaN, infinity or hex.
* The local time is read in the file's zone (UTC when unset). A local time
  skipped by a clock change moves forward by the gap; a repeated one takes the
  earlier offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.functions.formula import PLAIN_DECIMAL

# Characters Java's String.trim removes: everything up to and including U+0020.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))
_BLANK = r"^[\x00-\x20,]*$"
_STAMP = r"^[0-9]{8} [0-9]{9}$"

# Value columns a series carries after var_0 (the time).
VALUE_COLUMNS = 3

# Declared file layouts and how many value fields follow the time field.
LAYOUT_WIDTH = {"bid_ask_vol": 3, "bid_ask": 2, "mid_vol": 2, "bid": 1}


def trim_space(c: Column) -> Column:
    return F.trim(c, F.lit(_EDGE_CHARS))


def is_comment(value: Column) -> Column:
    return value.startswith("#")


def split_fields(value: Column) -> Column:
    """Fields after trailing commas are removed; an empty line has one field."""
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def layout_width(layout: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, width in LAYOUT_WIDTH.items():
        expr = F.when(layout == name, F.lit(width)).otherwise(expr)
    return expr


def local_stamp(stamp: Column) -> Column:
    """Strictly parse ``yyyyMMdd HHmmssSSS`` into a TIMESTAMP_NTZ, or null."""
    ok = stamp.rlike(_STAMP)
    hour = F.substring(stamp, 10, 2).cast("int")
    minute = F.substring(stamp, 12, 2).cast("int")
    second = F.substring(stamp, 14, 2).cast("int")
    sec = F.concat_ws(".", F.substring(stamp, 14, 2), F.substring(stamp, 16, 3)).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        F.substring(stamp, 1, 4).cast("int"),
        F.substring(stamp, 5, 2).cast("int"),
        F.substring(stamp, 7, 2).cast("int"),
        hour,
        minute,
        sec,
    )
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok & in_range, ts)


def epoch_millis(local_ts: Column, zone: Column) -> Column:
    """Epoch milliseconds of a local wall-clock time read in ``zone`` (null = UTC)."""
    utc = F.convert_timezone(F.coalesce(zone, F.lit("UTC")), F.lit("UTC"), local_ts)
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc)


def instant_from_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def parse_line_fields(df: DataFrame, value: str = "value", zone: str = "source_tz") -> DataFrame:
    """Add the width-independent facts about each line.

    Adds ``is_comment``, ``is_blank``, ``n_fields``, ``local_ts`` (null unless
    field 0 is a real date-time), ``epoch_ms``, ``first_bad`` (1-based index of
    the first value field that is not a plain decimal, 0 if none) and
    ``v_1..v_3`` (the first value fields as doubles where they are plain).
    """
    v = F.col(value)
    fields = F.col("_fields")
    texts = {j: F.col(f"_text_{j}") for j in range(1, VALUE_COLUMNS + 1)}
    out = df.withColumn("_fields", split_fields(v)).select(
        "*",
        is_comment(v).alias("is_comment"),
        v.rlike(_BLANK).alias("is_blank"),
        F.size(fields).alias("n_fields"),
        _trimmed_unless(_STAMP, F.get(fields, 0)).alias("_stamp"),
        *[_trimmed_unless(PLAIN_DECIMAL, F.get(fields, j)).alias(f"_text_{j}") for j in texts],
    )
    out = out.select("*", local_stamp(F.col("_stamp")).alias("local_ts"), *[text.rlike(PLAIN_DECIMAL).alias(f"_plain_{j}") for j, text in texts.items()])
    # Spark runs a function over an array far slower than one on a column, so only the fields after the usual ones are left to it
    rest = F.slice(fields, VALUE_COLUMNS + 2, F.greatest(F.size(fields) - VALUE_COLUMNS - 1, F.lit(0)))
    later = F.array_position(F.transform(rest, lambda f: ~trim_space(f).rlike(PLAIN_DECIMAL)), True).cast("int")
    first_bad = F.when(F.size(fields) > VALUE_COLUMNS + 1, F.when(later > 0, later + VALUE_COLUMNS).otherwise(0)).when(fields.isNotNull(), 0)
    for j in reversed(texts):
        first_bad = F.when(~F.col(f"_plain_{j}"), j).otherwise(first_bad)
    values = [F.when(F.col(f"_plain_{j}"), text.cast("double")).alias(f"v_{j}") for j, text in texts.items()]
    facts = ["is_comment", "is_blank", "n_fields", "local_ts"]
    return out.select(*df.columns, *facts, first_bad.alias("first_bad"), *values, epoch_millis(F.col("local_ts"), F.col(zone)).alias("epoch_ms"))


def _trimmed_unless(pattern: str, field: Column) -> Column:
    """``field`` without white space around it; one that fits ``pattern`` has none, which is found faster than it is trimmed."""
    return F.when(field.rlike(pattern), field).otherwise(trim_space(field))


def line_reason(width: Column) -> Column:
    """Why a parsed non-comment line cannot be a series row of width ``width``; null if good."""
    return (
        F.when(F.col("is_blank"), F.lit("blank"))
        .when(F.col("n_fields") < width + 1, F.lit("short"))
        .when(F.col("local_ts").isNull(), F.lit("bad_time"))
        .when((F.col("first_bad") >= 1) & (F.col("first_bad") <= width), F.lit("bad_number"))
    )


def series_values(width: Column) -> list[Column]:
    """``ts`` and ``var_0..var_3`` for a good line of width ``width``."""
    cols = [
        instant_from_millis(F.col("epoch_ms")).alias("ts"),
        F.col("epoch_ms").cast("double").alias("var_0"),
    ]
    for j in range(1, VALUE_COLUMNS + 1):
        cols.append(F.when(F.lit(j) <= width, F.col(f"v_{j}")).alias(f"var_{j}"))
    return cols
