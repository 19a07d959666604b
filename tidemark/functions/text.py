"""Text rendering."""

from pyspark.sql import Column, functions as F


def labelled_line(label: str, key: Column | str, value: Column | str) -> Column:
    """``[label]: key, value`` with a null key or value written as ``null``."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(f"[{label}]: "), F.coalesce(key.cast("string"), F.lit("null")), F.lit(", "),
                    F.coalesce(value.cast("string"), F.lit("null")))
