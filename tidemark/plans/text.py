"""Free-text jobs over the ``texts`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import text as text_ops
from tidemark.session import new_run_dir
from tidemark.sources import log
from tidemark.tables import read_table

DEFAULT_LABEL = "texts"


def uppercase_texts(spark: SparkSession, base: str) -> DataFrame:
    """Each text value upper-cased with the full Unicode mapping, its key kept."""
    rows = read_table(spark, base, "texts").select("seq", "msg_key", "msg_text")
    return text_ops.uppercase_values(rows)


def labelled_text_lines(spark: SparkSession, base: str, label: str = DEFAULT_LABEL,
                        out_dir: str | None = None) -> DataFrame:
    """Render ``[label]: key, value`` per text record, write the lines to a text
    folder for inspection and return them (one row per record)."""
    lines = text_ops.labelled_lines(read_table(spark, base, "texts"), label)
    target = out_dir or f"{new_run_dir(spark, 'labelled_text_lines')}/lines"
    log.write_text_lines(lines, target)
    return lines


# Reference SQL (DuckDB) for the rendered lines with the default label.
LABELLED_TEXT_LINES_SQL = """
SELECT seq, '[texts]: ' || coalesce(msg_key, 'null') || ', ' || coalesce(msg_text, 'null') AS line FROM texts"""
