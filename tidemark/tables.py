"""Reading landed tables and removing the repeats of at-least-once landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TABLE_SCHEMAS
from tidemark.session import new_run_dir


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``base`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def distinct_by_seq(df: DataFrame, *columns: str) -> DataFrame:
    """One row per ``seq`` for a table whose rows sharing a ``seq`` are identical.

    Because copies are identical, grouping on the projected columns (``seq``
    among them) is the same as keeping one row per ``seq``. It plans a hash
    aggregate with a map-side partial step, spread by the hash of all columns,
    so no key can be hot.
    """
    cols = list(dict.fromkeys(("seq",) + columns))
    return df.select(*cols).distinct()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work area and read it back, for results that are read several times."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
