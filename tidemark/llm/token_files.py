"""Token-id files: texts as token ids, entropy-coded in blocks that decode on their own.

Ids are coded with a static range asymmetric numeral system (rANS). One
frequency table, counted over all ids, is shared by all blocks. A document's
ids are cut into blocks of ``BLOCK`` ids; each block has a coder state of its
own, so all blocks of an Arrow slice are coded side by side in numpy. A file
row keeps every block's final state and word count, from which a reader can
start at any block, and a CRC-32 of the ids, which reading checks.

Folder layout, all Parquet: ``frequencies`` (``token``, ``frequency``) and
``blocks`` (``part``, ``start_in_part``, ``doc_id``, ``n_tokens``, ``states``,
``lengths``, ``words``, ``crc32``), where parts are ascending ranges of ``doc_id``.
"""

from __future__ import annotations

import re
import string
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.common import offsets, slices, text_bytes, with_text_columns

SCALE_BITS = 20
BLOCK = 1024
SLICE = 4 << 20
PART = 4 << 20
LOW = np.uint64(1 << 32)
BITS, WORD = np.uint64(SCALE_BITS), np.uint64(32)

TEXT_SLICE = 8 << 20

# Kinds of bytes: what the split pattern of byte-level BPE tells apart. Other bytes are unknown.
_SPACE, _BREAK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE = range(1, 7)
_OLD_LETTERS = "".join(c for c in map(chr, range(0xC0, 0x800))
                       if unicodedata.ucd_3_2_0.category(c)[0] == unicodedata.category(c)[0] == "L")
_ONE_TOKEN = re.compile(rf" ?(?:[A-Za-z{_OLD_LETTERS}]+|[0-9]+|[!-&(-/:-@\[-`{{-~]+)")


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each ASCII byte, and whether two bytes are one letter."""
    kinds, letters = np.zeros(256, np.uint8), np.zeros(1 << 16, bool)
    kinds[33:127] = _SIGN
    for kind, chars in ((_SPACE, b" "), (_BREAK, b"\t\n\v\f\r"), (_LETTER, string.ascii_letters.encode()),
                        (_DIGIT, string.digits.encode()), (_APOSTROPHE, b"'")):
        kinds[list(chars)] = kind
    letters[[int.from_bytes(c.encode(), "big") for c in _OLD_LETTERS]] = True
    return kinds, letters


def _cuts_between() -> np.ndarray:
    """Whether a token always ends between two bytes, by 8 times the kind of the first plus that of the second."""
    cuts = np.zeros((8, 8), bool)
    visible = [_LETTER, _DIGIT, _SIGN, _APOSTROPHE]
    for a in visible:
        cuts[a, [_SPACE, _BREAK, *(b for b in visible if b != a)]] = True
    cuts[_BREAK, visible] = True
    cuts[_SIGN, _APOSTROPHE] = cuts[_APOSTROPHE, _SIGN] = False
    cuts[_APOSTROPHE, _LETTER] = False  # as in "it's"
    return cuts.ravel()


_KINDS, _LETTER_PAIRS = _byte_kinds()
_CUTS = _cuts_between()
_WORD_STARTS = np.array([a in (_SPACE, _BREAK) and b > _BREAK for a in range(8) for b in range(8)])


def piece_ends(data: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Cut texts where byte-level BPE always starts a new token, so that pieces encode the same on their own.

    ``data`` holds the UTF-8 bytes of all texts, which end at ``ends``; texts
    marked in ``whole`` stay in one piece. Around characters of unknown kind
    nothing is cut but a last white space before a visible character.
    """
    kinds = _KINDS[data]
    lead = np.flatnonzero((data >= 0xC3) & (data < 0xE0))
    lead = lead[_LETTER_PAIRS[(data[lead].astype(np.uint16) << 8) | data[lead + 1]]]
    kinds[lead] = kinds[lead + 1] = _LETTER
    pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    cut = np.zeros(len(data) + 1, bool)  # before each byte, and at the end
    cut[1:-1] = _CUTS[pairs]
    pairs[inner - 1] = 0  # the next text does not tell how this one's last white space is read
    cut[:-2] |= _WORD_STARTS[pairs]
    for k in np.flatnonzero(whole):
        cut[(ends[k - 1] if k else 0):ends[k]] = False
    cut[ends] = True
    cut[0] = False
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _PieceIds(dict):
    """Ids (as bytes) of pieces of text, encoded on first sight.

    A word, number or run of signs is one unit for the split pattern, so it
    goes straight to the library's BPE model, which takes half the time.
    """

    LIMIT = 1_000_000

    def __init__(self, tokenizer, kind):
        super().__init__()
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.ids = lambda s: np.array(tokenizer.encode(s, add_special_tokens=False).ids, kind).tobytes()
        self.merge, self.letters = tokenizer.model.tokenize, _byte_letters()
        self.packed = [i.to_bytes(kind.itemsize, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, piece: str) -> bytes:
        if _ONE_TOKEN.fullmatch(piece):
            text = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            found = b"".join([self.packed[t.id] for t in self.merge(text)])
        else:
            found = self.ids(piece)
        if len(piece) <= 40 and len(self) < self.LIMIT:
            self[piece] = found
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> tuple[_PieceIds, np.dtype]:
    """The pieces seen so far; a Python worker keeps them from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    return _PieceIds(tokenizer, kind), kind


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes).

    Null and empty texts hold the end id only. Added tokens, such as
    ``<|endoftext|>``, that are written out in a text keep their own ids.
    """

    def setup():
        known, kind = _encoder(tokenizer_file)
        end = np.array([end_id], kind).tobytes()

        def run(texts: pa.Array):
            data, at = text_bytes(texts)
            whole = np.zeros(len(texts), bool)
            for token in known.added:  # they can stand inside a piece or reach over several
                whole |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
            ends = piece_ends(data, at[1:], whole)
            pieces = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)).dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
            last = np.searchsorted(ends, at[1:], "right")  # pieces up to the end of each text
            order = np.insert(pieces.indices.to_numpy(), last, len(distinct))
            ids = pa.array([*map(known.__getitem__, distinct), end], pa.large_binary()).take(pa.array(order))
            stops = np.append(0, offsets(ids)[last + np.arange(1, len(last) + 1)])
            return (np.diff(stops) // kind.itemsize, np.full(len(texts), kind.itemsize),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(stops), ids.buffers()[2]]))

        return run

    return with_text_columns(docs, "n_tokens long, id_bytes int, ids binary", setup, keep=("doc_id",), most=TEXT_SLICE)


def token_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, width in zip(batch.column("ids").to_pylist(), batch.column("id_bytes").to_pylist()):
                found = np.bincount(np.frombuffer(ids, f"<u{width}"), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         names=["token", "n"])

    return (tokens.select("ids", "id_bytes").mapInArrow(run, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** SCALE_BITS``, at least 1 for every id that occurs."""
    if not counts.sum():
        return counts.astype(np.uint64)
    scaled = np.where(counts > 0, np.maximum(1, counts * (1 << SCALE_BITS) // counts.sum()), 0)
    over = int(scaled.sum()) - (1 << SCALE_BITS)
    for k in np.argsort(-scaled, kind="stable"):  # common ids bear the rounding
        if not over:
            break
        change = min(over, int(scaled[k]) - 1) if over > 0 else over
        scaled[k] -= change
        over -= change
    if over:
        raise ValueError("more ids than the frequency table can hold")
    return scaled.astype(np.uint64)


def encode_blocks(ids: list[np.ndarray], freq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code blocks side by side. Returns final states, words per block and all words, block by block."""
    first = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
    order = np.argsort([-len(b) for b in ids], kind="stable")
    sizes = np.array([len(ids[k]) for k in order])
    steps = int(sizes[0]) if len(sizes) else 0
    table = np.zeros((steps, len(ids)), np.int64)
    for lane, k in enumerate(order):
        table[:len(ids[k]), lane] = ids[k]
    state = np.full(len(ids), LOW, np.uint64)
    words, out = np.zeros(table.shape, np.uint32), np.zeros(table.shape, bool)
    for i in range(steps - 1, -1, -1):
        n = int(np.searchsorted(-sizes, -i, "left"))  # lanes with more than i ids
        x, f, c = state[:n], freq[table[i, :n]], first[table[i, :n]]
        full = (x >> np.uint64(64 - SCALE_BITS)) >= f
        out[i, :n], words[i, :n] = full, x.astype(np.uint32)
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[:n] = (q << BITS) + (x - q * f) + c
    back = np.argsort(order, kind="stable")
    out = out.T[back]
    return state[back], out.sum(1), words.T[back][out]


def decode_blocks(states: np.ndarray, lengths: np.ndarray, words: np.ndarray, sizes: np.ndarray,
                  freq: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Ids of all blocks, one block after another. ``symbols`` maps each slot of the scale to its id."""
    first = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
    order = np.argsort(-sizes, kind="stable")
    at, state, ends = (np.cumsum(lengths) - lengths)[order], states[order].copy(), sizes[order]
    words = np.append(words, np.uint32(0))
    table = np.zeros((int(ends[0]) if len(ends) else 0, len(ends)), np.uint32)
    for i in range(len(table)):
        n = int(np.searchsorted(-ends, -i, "left"))
        slot = state[:n] & np.uint64((1 << SCALE_BITS) - 1)
        s = symbols.take(slot.view(np.int64))
        x = freq.take(s) * (state[:n] >> BITS) + slot - first.take(s)
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words.take(np.minimum(at[low], len(words) - 1))
        at[low] += 1
        state[:n] = x
        table[i, :n] = s
    back = np.argsort(order, kind="stable")
    return table.T[back][np.arange(len(table)) < sizes[:, None]]


def _block_sizes(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in each block of documents with ``n_tokens`` ids, and blocks per document."""
    blocks = -(-n_tokens // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK)
    sizes[np.cumsum(blocks)[blocks > 0] - 1] = ((n_tokens - 1) % BLOCK + 1)[blocks > 0]
    return sizes, blocks


def _range_starts(tokens: DataFrame, n: int) -> list:
    """The first ``doc_id`` of each of at most ``n`` ranges that hold about the same number of documents."""
    ranges = tokens.select("doc_id").repartitionByRange(n, "doc_id").withColumn("part", F.spark_partition_id())
    return sorted(r.start for r in ranges.groupBy("part").agg(F.min("doc_id").alias("start")).collect() if r.start is not None)


def write_token_files(tokens: DataFrame, path: str, part_ids: int = PART) -> None:
    """Write tokenized documents below the new folder ``path`` in ascending ``doc_id`` order.

    A part holds about ``part_ids`` ids, or more if ``spark.sql.shuffle.partitions`` allows fewer parts.
    """
    spark = tokens.sparkSession
    counted = token_counts(tokens).toPandas()  # at most one row per id of the vocabulary
    counts = np.zeros(int(counted.token.max()) + 1 if len(counted) else 1, np.int64)
    counts[counted.token] = counted.n
    freq = frequencies(counts)
    spark.createDataFrame([(int(k), int(freq[k])) for k in np.flatnonzero(freq)], "token long, frequency long") \
        .coalesce(1).write.parquet(f"{path}/frequencies")

    n_parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + int(counts.sum()) // part_ids)
    range_starts = _range_starts(tokens, n_parts)  # from the ids of documents alone, so that texts are coded once

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids", SLICE):
                docs = [np.frombuffer(i, f"<u{w}") for i, w in zip(part.column("ids").to_pylist(),
                                                                  part.column("id_bytes").to_pylist())]
                sizes, blocks = _block_sizes(np.array([len(d) for d in docs]))
                cut = [d[k:k + BLOCK] for d in docs for k in range(0, len(d), BLOCK)]
                state, length, words = encode_blocks(cut, freq)
                ends = np.cumsum(blocks)
                word_ends = np.concatenate(([0], np.cumsum(length)))
                rows = [(state[a:b].astype("<u8").tobytes(), length[a:b].astype("<u4").tobytes(),
                         words[word_ends[a]:word_ends[b]].astype("<u4").tobytes())
                        for a, b in zip(ends - blocks, ends)]
                checks = [zlib.crc32(d.astype("<u4").tobytes()) for d in docs]
                ranges = [0 if d is None else max(0, bisect_right(range_starts, d) - 1) for d in part.column("doc_id").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges, pa.int32()), part.column("doc_id"), part.column("n_tokens"),
                     *(pa.array([r[k] for r in rows], pa.binary()) for k in range(3)), pa.array(checks, pa.int64())],
                    names=["part", "doc_id", "n_tokens", "states", "lengths", "words", "crc32"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            ends = start + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = np.concatenate(([start], ends[:-1]))[:len(ends)]
            start = int(ends[-1]) if len(ends) else start
            yield pa.RecordBatch.from_arrays(
                [pa.array(starts, pa.int64()), *batch.columns], names=["start_in_part", *batch.schema.names])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    coded = f"part int, doc_id {kind}, n_tokens long, states binary, lengths binary, words binary, crc32 long"
    (tokens.mapInArrow(run, coded)
     .repartitionById(n_parts, "part").sortWithinPartitions("doc_id", "n_tokens", "crc32")
     .mapInArrow(place, f"start_in_part long, {coded}")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (4 bytes each)."""
    table = spark.read.parquet(f"{path}/frequencies").toPandas()  # bounded by the vocabulary
    freq = np.zeros(int(table.token.max()) + 1 if len(table) else 1, np.uint64)
    freq[table.token] = table.frequency
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per part: the ids written before it.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(len(freq)), freq.astype(np.int64))
        for batch in batches:
            for part in slices(batch, "words", SLICE):
                n = part.column("n_tokens").to_numpy()
                sizes, _ = _block_sizes(n)
                raw = [np.frombuffer(b"".join(part.column(c).to_pylist()), t)
                       for c, t in (("states", "<u8"), ("lengths", "<u4"), ("words", "<u4"))]
                ids = decode_blocks(raw[0], raw[1].astype(np.int64), raw[2], sizes, freq, symbols).astype("<u4")
                ends = np.cumsum(n)
                found = [ids[a:b].tobytes() for a, b in zip(ends - n, ends)]
                if [zlib.crc32(i) for i in found] != part.column("crc32").to_pylist():
                    raise ValueError("token file is damaged: the checksum of a document's ids differs")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), part.column("start_in_part"),
                     part.column("n_tokens"), pa.array(found, pa.binary())],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    kind = blocks.schema["doc_id"].dataType.simpleString()
    return (blocks.mapInArrow(run, f"doc_id {kind}, part int, start_in_part long, n_tokens long, ids binary")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))
