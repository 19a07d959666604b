"""Record keys."""

from pyspark.sql import Column, functions as F


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def long_key_bytes(value: Column | str) -> Column:
    """A long as 8 bytes, big-endian two's complement (the broker's long key)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))
