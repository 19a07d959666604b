"""JSON payloads of the wire format, decoded and encoded with built-in functions.

Decoding rules: field names match exactly and unknown fields are ignored;
a missing int is 0, a missing double 0.0, a missing boolean false and other
missing fields null; numbers given as quoted text count when the text is a
number; dates are wire date texts (see ``tidemark.functions.dates``). A null
payload or the text ``null`` is a delete, not an error. A payload that is not
one well-formed JSON object, has a number field that is not a number, or a
date in none of the accepted forms is ``bad``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidemark.functions.dates import format_wire_date, parse_wire_date

STATUS_RECORD = "record"
STATUS_NULL = "null"
STATUS_BAD = "bad"
# Why a payload is bad, checked in this order.
REASON_MALFORMED = "malformed_json"
REASON_NUMBER = "unreadable_number"
REASON_DATE = "unreadable_date"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
# What a missing field of these types stands for.
_DEFAULTS = {"integer": 0, "double": 0.0, "boolean": False}
# Field of the element that is added after a payload; no record has it.
_END = "_end_of_payload"


def _read(raw: Column, dtype: T.DataType, session_tz: str) -> Column:
    """What a field's text says, null if it is absent or unreadable. Numbers are doubles, which hold every int."""
    if isinstance(dtype, (T.IntegerType, T.DoubleType)):
        return F.when(raw.rlike(_NUMBER), raw).try_cast("double")  # the cast alone also takes "NaN" and "12f"
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(raw).isin("true", "false"), F.lower(raw) == "true")
    return parse_wire_date(raw, session_tz) if isinstance(dtype, T.TimestampType) else raw


def _fitting(value: Column, dtype: T.DataType) -> Column:
    """A value that :func:`_read` found, if the field's type can hold it."""
    if isinstance(dtype, T.IntegerType):
        return F.when((value == F.floor(value)) & value.between(_INT_MIN, _INT_MAX), value.cast("int"))
    return value


def _zone(df: DataFrame, session_tz: str | None) -> str:
    return session_tz or df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def decode_payloads(feed: DataFrame, record: T.StructType, payload: str = "payload",
                    keep: tuple[str, ...] = ("seq",), session_tz: str | None = None) -> DataFrame:
    """Add ``status``, ``reason`` and the typed record fields to each feed row.

    ``status`` is ``record``, ``null`` (a delete) or ``bad``; ``reason`` says
    why a row is bad (not one JSON object, a number field that is not a
    number, or an unreadable date); record fields are null unless the status
    is ``record``. All work is per row in the JVM.
    """
    session_tz = _zone(feed, session_tz)
    fields = record.fields
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*record.names, _END)])
    text = F.col(payload).cast("string")
    # Read as an array with a last element of our own, a payload is neither closed early nor followed by more text.
    parsed = feed.select(*keep, F.col(payload), F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(schema), {"allowSingleQuotes": "false"}).alias("_all"))
    whole = (F.size("_all") == 2) & F.get("_all", F.lit(1))[_END].isNotNull() & F.ltrim(text).startswith("{")
    raw = F.get("_all", F.lit(0))
    # Later filters stay above explode, so every field is read once however often its value is used.
    read = parsed.select(*keep, F.col(payload), F.explode(F.array(F.struct(
        F.coalesce(whole, F.lit(False)).alias("whole"),
        F.struct(*(raw[f.name].isNotNull().alias(f.name) for f in fields)).alias("given"),
        F.struct(*(_read(raw[f.name], f.dataType, session_tz).alias(f.name) for f in fields)).alias("found")))).alias("_read"))
    values = {f.name: _fitting(F.col(f"_read.found.{f.name}"), f.dataType) for f in fields}

    def unreadable(dates: bool) -> Column:
        return _any([F.col(f"_read.given.{f.name}") & values[f.name].isNull() for f in fields
                     if isinstance(f.dataType, T.TimestampType) == dates])

    is_null = F.col(payload).isNull() | (F.trim(text) == F.lit("null"))
    reason = (F.when(is_null, F.lit(None).cast("string"))
              .when(~F.col("_read.whole"), F.lit(REASON_MALFORMED))
              .when(unreadable(dates=False), F.lit(REASON_NUMBER))
              .when(unreadable(dates=True), F.lit(REASON_DATE)))
    staged = read.withColumn("reason", reason).withColumn(
        "status", F.when(is_null, F.lit(STATUS_NULL)).when(F.col("reason").isNotNull(), F.lit(STATUS_BAD))
        .otherwise(F.lit(STATUS_RECORD)))

    def decoded(field: T.StructField) -> Column:
        value = values[field.name]
        default = _DEFAULTS.get(field.dataType.typeName())
        value = value if default is None else F.coalesce(value, F.lit(default))
        return F.when(F.col("status") == STATUS_RECORD, value).cast(field.dataType).alias(field.name)

    return staged.select(*keep, F.col(payload), "status", "reason", *map(decoded, fields))


def _any(flags: list[Column]) -> Column:
    if not flags:
        return F.lit(False)
    return F.greatest(*flags) if len(flags) > 1 else flags[0]


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded records, bad rows). Deletes (null payloads) are in neither."""
    return (decoded.where(F.col("status") == STATUS_RECORD),
            decoded.where(F.col("status") == STATUS_BAD))


def encode_json(df: DataFrame, fields: list[str], date_fields: tuple[str, ...] = (),
                session_tz: str | None = None) -> Column:
    """UTF-8 JSON text of ``fields`` in the wire format: dates as wire text, null fields omitted.

    ``session_tz`` defaults to the zone of ``df``'s session.
    """
    session_tz = _zone(df, session_tz)
    cols = [format_wire_date(c, session_tz).alias(c) if c in date_fields else F.col(c) for c in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
