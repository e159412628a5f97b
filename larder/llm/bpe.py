"""Byte-level BPE: an exact linear-time encoder that backtracks over longest matches, and a
decoder that reads token bytes from an offset table.

An Aho-Corasick pass finds the longest token at every position. The encoder appends it if BPE
would leave it beside the token before (the pair is compatible), else it tries the token's next
shorter prefix, and if none fits it takes the last token back. What remains is the exact merge
result, whatever the length of the text.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.slices import by_bytes

# The split pattern of byte-level BPE vocabularies of this family, with {L}, {N} and {S} for the
# characters of letters, numbers and white space.
PIECES = r" ?[{L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"


@cache
def piece_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """PIECES for texts of characters up to `last`, with its classes spelled out as ranges: `re`
    lacks the classes, but runs several times as fast as a module that has them."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, last + 1)]))
    ranges = lambda kind: "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(kind + "+", every))
    return re.compile(PIECES.format(L=ranges(r"\p{L}"), N=ranges(r"\p{N}"), S=ranges(r"\s")))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder of one vocabulary, given as the JSON text of the tokenizers library."""

    def __init__(self, vocabulary_json: str, remembered: int = 1 << 16):
        spec = json.loads(vocabulary_json)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t).decode("latin-1"): i for t, i in vocabulary.items() if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        # a merge's rank decides its order; `halves` undoes the merge that made a token
        self.merged, self.halves, self.rank = {}, {}, {}
        for rank, (a, b) in enumerate(pairs):
            a, b, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged[a, b] = rank
            if whole not in self.halves:
                self.halves[whole], self.rank[whole] = (a, b), rank
        self.lengths = {i: len(t) for t, i in self.ids.items()}
        self.matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matcher.add_word(token, i)
        self.matcher.make_automaton()
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t, i in self.ids.items()}
        by_id = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.special_ids = special
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.remembered, self.known = remembered, {}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens apart: no merge across their border comes before the
        merges that build them. Undoes these merges from the last to the first."""
        limit = sys.maxsize
        while True:
            if self.merged.get((left, right), sys.maxsize) < limit:
                return False
            # of equal ranks the left merge comes first, so the right one is undone first
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:
                limit, right = b + 1, self.halves[right][0]

    def piece(self, text: str) -> list[int]:
        """Token ids of one piece, given as a letter per byte."""
        tokens, before = [], None
        for _, token in self.matcher.iter_long(text):
            if before is not None and not self.compatible(before, token):
                return self._backtrack(text)
            tokens.append(before := token)
        return tokens

    def _backtrack(self, text: str) -> list[int]:
        lengths, longest = self.lengths, [0] * len(text)
        # of the matches that start at a place, the longest ends last
        for end, token in self.matcher.iter(text):
            longest[end + 1 - lengths[token]] = token
        tokens, at, token = [], 0, longest[0]
        open_ = bytearray(b"\1") * (len(text) + 1)
        while at < len(text):
            before = tokens[-1] if tokens else None
            while token is not None and not (open_[at + lengths[token]] and (before is None or self.compatible(before, token))):
                token = self.shorter[token]
            if token is None:
                # nothing fits here: take the last token back; closing this place rules it out
                open_[at] = 0
                token = tokens.pop()
                at -= lengths[token]
            else:
                tokens.append(token)
                at += lengths[token]
                token = longest[at] if at < len(text) else None
        return tokens

    def encode_text(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        known, out = self.known, []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.special_ids:
                out.append(np.int32(self.special_ids[part]).tobytes())
                continue
            # half the size in UTF-16 is the length, if no character needs two units
            pieces = piece_pattern(0xFFFF if len(part.encode("utf-16-le")) == 2 * len(part) else sys.maxunicode)
            for piece in pieces.findall(part):
                ids = known.get(piece)
                if ids is None:
                    ids = array("i", self.piece(piece.encode().decode("latin-1"))).tobytes()
                    if len(piece) < 64:
                        if len(known) >= self.remembered:
                            known.clear()
                        known[piece] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.bytes[at].tobytes().decode("utf-8", "replace")


@cache
def codec(vocabulary_json: str) -> Codec:
    """One codec per vocabulary and Python worker, so tasks share what it remembers."""
    return Codec(vocabulary_json)


def encode(texts: DataFrame, key: str, text: str, vocabulary_file: str, decoded: bool = True) -> DataFrame:
    """Encode every whole text and, if wanted, decode the ids again.

    Returns the key, n_tokens, ids and decoded (the text of the ids). A null text is empty: no
    tokens. An added token's string in a text is that token. Rows with equal or null keys are encoded
    each by itself; an empty table gives an empty result, and other columns are ignored.

    `vocabulary_file` is a path on the driver; its content, a few MB, goes to the executors. Tasks
    work on about 1 MB of text at a time, or on one longer text."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = texts.sparkSession.sparkContext.broadcast(f.read())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary.value)
        for part in by_bytes(rows, 1):
            ids = [own.encode_text(t or "") for t in part.column(1).to_pylist()]
            sizes = np.array([len(i) for i in ids])
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids)))]
            if decoded:
                columns.append(pa.array(map(own.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_tokens", "ids", "decoded"][: len(columns)])

    kind = texts.schema[key].dataType.simpleString()
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, n_tokens long, ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(batches, schema).withColumnRenamed("key", key)
