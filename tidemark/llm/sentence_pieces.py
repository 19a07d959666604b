"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is escaped (spaces become ``▁``, one is put in front) and cut before
every run of ``▁``: no vocabulary entry crosses such a cut, so each unit
encodes on its own. Within a unit, an agenda holds all adjacent symbol pairs
that form a piece, best score first and leftmost on ties; merging a pair adds
the pairs it makes with its neighbours. Symbols without a piece become byte
pieces.

Each Arrow slice's new units are also encoded by the sentencepiece library;
a difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.common import with_text_columns

SPACE = "▁"
_RUN = re.compile("(?<! )(?= )")
_LETTERS = re.compile(r"[^\W\d_]+")
NO_PIECE = float("inf")


class PieceEncoder(dict):
    """Ids of a unit's pieces, kept for units seen before.

    A unit's key is its plain text without the first space. Ids are kept as
    bytes, 4 for each: they join fast, and the garbage collector skips them.
    """

    LIMIT = 600_000
    SHORT = 48

    def __init__(self, model_file: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        n = self.library.get_piece_size()
        plain = [k for k in range(n) if not (self.library.is_control(k) or self.library.is_unknown(k)
                                             or self.library.is_byte(k) or self.library.is_unused(k))]
        self.ids = {self.library.id_to_piece(k): k for k in plain}
        self.costs = {piece: -self.library.get_score(k) for piece, k in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        #: No piece crosses the end of a run of letters, so what follows a word can be looked up apart from it.
        self.words_end = not any(a.isalpha() and not b.isalpha() for p in self.ids for a, b in zip(p, p[1:]))
        self.after_word = lru_cache(1 << 14)(self.merge)
        self.fresh: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        word = self.words_end and _LETTERS.match(key)
        if word and word.end() < len(key) and word[0].isalpha():
            ids = self[word[0]] + self.after_word(key[word.end():])
        else:
            ids = self.merge(SPACE + key)
        self.fresh[key] = ids
        if len(key) <= 40 and len(self) < self.LIMIT:
            self[key] = ids
        return ids

    def merge(self, unit: str) -> bytes:
        """Ids of a text in which no piece crosses an end."""
        symbols = list(unit.replace(" ", SPACE))
        symbols = self.merge_short(symbols) if len(symbols) <= self.SHORT else self.merge_long(symbols)
        try:
            ids = [self.ids[s] for s in symbols]
        except KeyError:
            ids = chain.from_iterable([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()]
                                      for s in symbols)
        return array("i", ids).tobytes()

    def merge_short(self, symbols: list[str]) -> list[str]:
        """Merge pairs with the agenda in a plain list, in the pairs' places: the fastest form for a word."""
        cost = self.costs.get
        agenda = [cost(a + b, NO_PIECE) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NO_PIECE:
            k = agenda.index(best)
            symbols[k] += symbols.pop(k + 1)
            del agenda[k]
            if k < len(agenda):
                agenda[k] = cost(symbols[k] + symbols[k + 1], NO_PIECE)
            if k:
                agenda[k - 1] = cost(symbols[k - 1] + symbols[k], NO_PIECE)
        return symbols

    def merge_long(self, symbols: list[str | None]) -> list[str]:
        """Merge pairs with the agenda in a heap, whose time hardly grows faster than the unit."""
        cost = self.costs.get
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost(a + b), k, a + b) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.costs]
        heapq.heapify(agenda)
        while agenda:
            _, k, pair = heapq.heappop(agenda)
            right = after[k]
            if symbols[k] is None or right >= n or symbols[k] + symbols[right] != pair:
                continue  # one side has been merged since
            symbols[k], symbols[right] = pair, None
            after[k] = right = after[right]
            if right < n:
                before[right] = k
                if pair + symbols[right] in self.costs:
                    heapq.heappush(agenda, (cost(pair + symbols[right]), k, pair + symbols[right]))
            left = before[k]
            if left >= 0 and symbols[left] + pair in self.costs:
                heapq.heappush(agenda, (cost(symbols[left] + pair), left, symbols[left] + pair))
        return [s for s in symbols if s is not None]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:  # runs of spaces, or spaces at an end
            words = [u[1:] for u in _RUN.split(" " + text) if u]
        return b"".join(map(self.__getitem__, words))

    def check(self) -> None:
        """Compare units first seen since the last check with the library."""
        fresh, self.fresh = self.fresh, {}
        fresh.pop("", None)  # a space alone, which the library reads as an empty text
        for key, expected in zip(fresh, self.library.encode(list(fresh), num_threads=1)):
            if fresh[key] != array("i", expected).tobytes():
                raise ValueError(f"pieces of {key!r} differ from the sentencepiece library's")


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    """The encoder with the units seen so far; a Python worker keeps it from task to task."""
    return PieceEncoder(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (ending with the end id), ``n_tokens`` and ``decoded``, the text the ids decode to.

    Null and empty texts hold the end id only and decode to an empty text.
    """

    def setup():
        encoder = _encoder(model_file)
        end = array("i", [encoder.library.eos_id()]).tobytes()

        def run(texts: pa.Array):
            found = [encoder.encode(t) + end for t in texts.to_pylist()]
            encoder.check()
            flat = np.frombuffer(b"".join(found), np.int32)
            ends = np.cumsum([len(f) // 4 for f in found])
            starts = np.concatenate(([0], ends[:-1]))
            lists = pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), flat)
            return lists, ends - starts, encoder.library.decode([flat[a:b].tolist() for a, b in zip(starts, ends)])

        return run

    return with_text_columns(docs, "token_ids array<int>, n_tokens long, decoded string", setup, keep)
