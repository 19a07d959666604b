"""Document fingerprints by winnowing, and how alike two fingerprints are.

A fingerprint is the list of marks (:mod:`tidemark.llm.winnowing`) of a text's
words, with their positions. Texts that share ``GRAM + WINDOW - 1`` words in a
row share a mark. Of words with more than ``LONG`` bytes, such as sentences of
scripts without blanks and encoded lines, every ``PIECE`` characters in a row
count as a word. All steps are DataFrame expressions. Null texts count as
empty; empty texts have no marks, and two of them are alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.winnowing import bind, mark_hash, marks

GRAM = 2
WINDOW = 3
LONG = 48
PIECE = 4


def _pieces(word: Column) -> Column:
    """Hashes of every ``PIECE`` characters in a row."""
    # Single characters are looked up in an array: cutting a string walks it from its start each time.
    return bind(F.split(word, ""), lambda c: F.transform(
        F.sequence(F.lit(0), F.size(c) - PIECE), lambda i: F.xxhash64(*(F.get(c, i + n) for n in range(PIECE)))))


def fingerprint(text: Column) -> Column:
    """Marks of the words of ``text``, in order."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def is_long(word: Column) -> Column:
        return F.octet_length(word) > LONG

    def hashed(all_words: Column) -> Column:
        cut = F.flatten(F.transform(all_words, lambda w: F.when(is_long(w), _pieces(w)).otherwise(F.array(F.xxhash64(w)))))
        return F.when(F.exists(all_words, is_long), cut).otherwise(F.transform(all_words, lambda w: F.xxhash64(w)))

    return marks(bind(words, hashed), GRAM, WINDOW)


def hashes(mark_list: Column) -> Column:
    """A fingerprint without positions, each hash once."""
    return F.array_distinct(F.transform(mark_list, mark_hash))


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints without positions."""
    common = F.size(F.array_intersect(one, other))
    every = F.size(one) + F.size(other) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def _range_of(value: Column, starts: list) -> Column:
    """Number of the range that ``value`` falls in, from 1; ``starts`` is sorted. Looks at few of the starts."""
    step = math.isqrt(len(starts)) + 1
    block = F.greatest(F.size(F.filter(F.lit(starts[::step]), lambda s: s <= value)), F.lit(1)) - 1
    inner = F.slice(F.lit(starts), block * step + 1, step)
    return F.greatest(block * step + F.size(F.filter(inner, lambda s: s <= value)), F.lit(1))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next document in ascending order of ``doc_id``, a number.

    The last document gets the first one's text. Rows without a ``doc_id``
    come first, and rows sharing one follow each other by text.

    The ids are cut into ranges that start at ids of the table. Each range
    also gets the rows that start the next one, so every row finds its
    successor in its own range and no task sorts them all.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id", F.col("doc_id").cast("double").alias("at")).where("doc_id is not null")
    cuts = sorted(set(ids.approxQuantile("at", [k / parts for k in range(parts)], 0.25 / parts))) or [0.0]
    starts = sorted(r[1] for r in ids.groupBy(_range_of(F.col("at"), cuts)).agg(F.min("doc_id")).collect()) or [0]
    some_null = docs.where("doc_id is null").limit(1).count() > 0
    first = F.lit(None if some_null else starts[0])

    own = _range_of(F.col("doc_id"), starts)
    opens = (F.col("own") > 1) & F.array_contains(F.slice(F.lit(starts), F.col("own"), F.lit(1)), F.col("doc_id"))
    places = F.array_compact(F.array(
        F.struct(F.col("own").alias("range"), F.lit(False).alias("guest")),
        F.when(opens, F.struct((F.col("own") - 1).alias("range"), F.lit(True).alias("guest"))),
        F.when(F.col("doc_id").eqNullSafe(first), F.struct(F.lit(len(starts)).alias("range"), F.lit(True).alias("guest")))))
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), own.alias("own"))
            .select("doc_id", "text", F.inline(places))
            .withColumn("next_text", F.lead("text").over(in_order))
            .where("not guest").select("doc_id", "text", "next_text"))


def with_edited_text(docs: DataFrame) -> DataFrame:
    """Add ``n_chars`` and ``edited_text``: the last quarter replaced by as much of the start of ``next_text``."""
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    return docs.withColumns({
        "n_chars": size.cast("long"),
        "edited_text": F.concat(F.col("text").substr(F.lit(1), size - quarter), F.col("next_text").substr(F.lit(1), quarter))})
