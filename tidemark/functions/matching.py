"""String comparison."""

from pyspark.sql import Column, functions as F


def equals_ignore_case(value: Column | str, target: str) -> Column:
    """``value`` equals ``target`` ignoring case, with no trimming.

    Null never matches: the predicate is null, which filters, ``when``
    branches and ``count_if`` treat as false. It is kept a plain comparison so
    filters reach the Parquet scan where possible.
    """
    value = F.col(value) if isinstance(value, str) else value
    if target.lower() == target.upper():
        # Nothing to fold (an id made of digits): plain equality, which Parquet
        # can use to skip row groups.
        return value == F.lit(target)
    return F.lower(value) == F.lit(target.lower())
