"""License notices in documents: MinHash bands over overlapping windows, then exact containment.

Every window of ``GRAM + WINDOW - 1`` words is a set of word pairs, and its
smallest hash under each of ``BANDS`` random orders is a band of one value. A
document's window that equals a template's agrees in all bands; one that
shares half of all pairs agrees in at least one with a probability of
``1 - 0.5 ** BANDS`` (94 %), and a notice has several windows. Each agreement
points to a place in the document where most of the template's word pairs
must then be found, among them all pairs of its deciding phrases, such as the
license's name and version. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.common import saved
from tidemark.llm.decontamination import word_hashes
from tidemark.llm.winnowing import mark_hash, mark_position, marks

GRAM = 2
WINDOW = 4
BANDS = 4
SLACK = 2
LEAST = 0.8

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3")]

#: Usual wordings by which texts state their license, each with the phrases that tell it from similar ones.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ["Apache License, Version 2.0"]),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND", []),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met", []),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", [f"CC {code} 4.0"]) for code in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.", [f"Creative Commons {name} 4.0"])
      for code, name in _CREATIVE_COMMONS.items()),
    *((code, f"This work is licensed under the {name}, version {version}.", [f"{name}, version {version}"]) for code, name, version in _GNU),
    ("MIT", "Released under the MIT License.", ["MIT License"]),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction", []),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["Mozilla Public License, v. 2.0"]),
]


def _band(words: Column, band: int) -> Column:
    return marks(F.transform(words, lambda w: F.xxhash64(w, F.lit(band))), GRAM, WINDOW)


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - GRAM + 1, F.lit(1))),
                                        lambda i: F.xxhash64(F.slice(words, i, GRAM))))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str, list[str]]] | None = None, least: float = LEAST) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` (of its best match) and ``start`` (of its first, in words) of each license found in each document.

    A notice is a license, a text and its deciding phrases, of two words or
    more. It matches where at least ``least`` of its word pairs, and all of its
    deciding phrases' pairs, stand in a stretch of its length. Of notices that overlap only the best counts. Null and empty texts match nothing; rows sharing a ``doc_id``
    are reported together.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(k, *n) for k, n in enumerate(notices or NOTICES)], "notice int, license string, text string, phrases array<string>")
    deciding = F.array_distinct(F.flatten(F.transform("phrases", lambda p: _pairs(word_hashes(p)))))
    known = known.select("notice", "license", word_hashes(F.col("text")).alias("notice_words"), deciding.alias("deciding"))
    pairs = known.select("notice", "license", F.size("notice_words").alias("length"), _pairs(F.col("notice_words")).alias("pairs"), "deciding")

    def tagged(band: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(band).alias("band"), m.alias("mark")))

    def banded(rows: DataFrame, words: str) -> DataFrame:
        return rows.select("*", F.inline(F.flatten(F.array(*(tagged(b, _band(F.col(words), b)) for b in range(BANDS))))))

    keys = (banded(known, "notice_words").select("notice", F.size("notice_words").alias("length"), F.col("band").alias("notice_band"),
                                                mark_hash(F.col("mark")).alias("key"), mark_position(F.col("mark")).alias("notice_at")))
    keys = saved(keys.coalesce(1), "license_bands")  # bounded by the list of notices
    at = banded(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), "words")
    met = at.join(F.broadcast(keys), (mark_hash(F.col("mark")) == F.col("key")) & (F.col("band") == F.col("notice_band")))
    start = F.greatest(mark_position(F.col("mark")) - F.col("notice_at") - SLACK, F.lit(0))
    places = met.select("doc_id", "notice", start.alias("start"), F.slice("words", start + 1, F.col("length") + 2 * SLACK).alias("near"))
    share = F.size(F.array_intersect("pairs", _pairs(F.col("near")))) / F.size("pairs")
    decided = F.size(F.array_except("deciding", _pairs(F.col("near")))) == 0
    matches = (places.join(F.broadcast(pairs), "notice").withColumn("containment", share).where((F.col("containment") >= least) & decided)
               .groupBy("doc_id").agg(F.collect_set(F.struct("containment", "length", "start", "license")).alias("found")))

    def better(one: Column, other: Column) -> Column:
        """``one`` overlaps ``other`` and fits better; a longer notice wins a tie."""
        meet = (one["start"] < other["start"] + other["length"]) & (other["start"] < one["start"] + one["length"])
        return meet & (one["license"] != other["license"]) & (F.struct(one["containment"], one["length"], one["license"])
                                                              > F.struct(other["containment"], other["length"], other["license"]))

    best = F.filter("found", lambda m: ~F.exists("found", lambda o: better(o, m)))
    return matches.select("doc_id", F.inline(best)).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("start").alias("start"))
