"""Text record transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import labelled_line


def uppercase_values(df: DataFrame, value: str = "msg_text") -> DataFrame:
    """Upper-case the value with the full Unicode mapping (ß becomes SS, ﬁ becomes FI); keys unchanged."""
    return df.withColumn(value, F.upper(F.col(value)))


def labelled_lines(df: DataFrame, label: str, key: str = "msg_key", value: str = "msg_text",
                   keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Render ``[label]: key, value`` per record."""
    return df.select(*[c for c in keep if c in df.columns], labelled_line(label, key, value).alias("line"))
