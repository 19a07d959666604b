"""Winnowing as column expressions: the smallest k-gram hash of every sliding window.

Two texts that share ``k + window - 1`` words in a row select the same k-gram
of them, wherever the span stands, so looking up selected k-grams finds every
such span. A mark packs the upper bits of a k-gram's hash with its position;
smaller values lie further right, so ties go to the rightmost k-gram.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

POSITION_BITS = 28
_POSITION = (1 << POSITION_BITS) - 1


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _chosen(hashes: Column, k: int, window: int, finish: Callable[[Column], Column]) -> Column:
    # Reading single elements is faster than slicing. Beyond the end they are null, which hash and minimum skip.
    def grams(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - k, F.lit(0))), lambda i: F.xxhash64(
            *(F.get(h, i + n) for n in range(k))).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(_POSITION - i))

    def smallest(g: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(g) - window, F.lit(0)))
        return finish(F.transform(starts, lambda j: F.least(*(F.get(g, j + n) for n in range(window)))))

    return bind(hashes, lambda h: F.when(F.size(h) > 0, bind(grams(h), smallest)).otherwise(F.array().cast("array<bigint>")))


def marks(hashes: Column, k: int, window: int) -> Column:
    """Marks of an array of word hashes. Fewer than ``k`` words are one k-gram; no words have no marks."""
    return _chosen(hashes, k, window, F.array_distinct)


def window_marks(hashes: Column, k: int, window: int) -> Column:
    """The mark that each window selects, in the order of the windows."""
    return _chosen(hashes, k, window, lambda every: every)


def mark_hash(mark: Column) -> Column:
    return F.shiftright(mark, POSITION_BITS)


def mark_position(mark: Column) -> Column:
    return (F.lit(_POSITION) - mark.bitwiseAND(F.lit(_POSITION))).cast("int")
