"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of byte strings form a monoid: two neighbouring encodings are joined by re-encoding a
window around their border.  A sequence of tokens is the encoding of its bytes exactly when every
adjacent pair is the encoding of its own bytes, so the window grows until the tokens at its two
edges pass that test; everything outside it is then final.  Long pieces are halved recursively and
joined on the way up.  Decoding concatenates token bytes.

Texts are first cut into the matches of the vocabulary's split pattern; tokens never cross them.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: White space of the split pattern (Unicode's White_Space property).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0            "
    "    　"
)

#: What follows a space that is not the start of a word, number or symbol run.
SPACE_OR_END = {"", *WHITE_SPACE}

#: The pieces of a text that are encoded on their own: contractions, words, numbers, symbols, white
#: space.  A word, number or symbol run takes one space before it along.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)

#: Pieces up to this many bytes are merged directly; longer ones are halved.
LEAF_BYTES = 64

#: Entries kept per cache and worker process; a full cache starts afresh.
CACHE_ENTRIES = 300_000

_NO_MERGE = 1 << 60


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the contents of a file of ``base64 id`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; a token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        # Finds the longest token at each position; bytes are passed as the characters 0 to 255.
        self._leaves = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._leaves.add_word(token.decode("latin-1"), rank)
        self._leaves.make_automaton()
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._opening_space = regex.compile(f" (?=[^{WHITE_SPACE}])")
        self._words: dict[str, tuple[int, ...]] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[tuple[int, int], list[int]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until no pair is a token."""
        ranks = self.ranks
        if data in ranks:
            return [ranks[data]]
        if len(data) > LEAF_BYTES:
            return self._merge_long(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        scores = [ranks.get(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)]
        while scores and (best := min(scores)) < _NO_MERGE:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = ranks.get(parts[at - 1] + parts[at], _NO_MERGE)
            if at < len(scores):
                scores[at] = ranks.get(parts[at] + parts[at + 1], _NO_MERGE)
        return [ranks[part] for part in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges from a heap of candidates, for windows that grew long."""
        ranks, size = self.ranks, len(data)
        end = list(range(1, size + 1))  # of the part that starts here; 0 once merged into its left neighbour
        before = list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[start], end[middle] = stop, 0
            before[stop] = start
            if start and (rank := ranks.get(data[before[start] : stop])) is not None:
                heapq.heappush(heap, (rank, before[start], stop))
            if stop < size and (rank := ranks.get(data[start : end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[data[start : end[start]]])
            start = end[start]
        return ids

    def pair(self, left: int, right: int) -> list[int]:
        """The encoding of two tokens' joined bytes."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= CACHE_ENTRIES:
                self._pairs.clear()
            known = self._pairs[left, right] = self.merge(self.token_bytes[left] + self.token_bytes[right])
        return known

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens are the encoding of their own bytes."""
        return self.pair(left, right) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joined bytes of two encodings, neither empty."""
        window = self.pair(left[-1], right[0])
        if window == [left[-1], right[0]]:
            return left + right
        before = after = 1
        while True:
            left_holds = before >= len(left) or self.stable(left[-before - 1], window[0])
            right_holds = after >= len(right) or self.stable(window[-1], right[after])
            if left_holds and right_holds:
                return left[:-before] + window + right[after:]
            before *= 1 if left_holds else 2
            after *= 1 if right_holds else 2
            window = self.merge(self.decode(left[-before:] + right[:after]))

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece.

        Long pieces are halved and the encodings of the halves joined.  The leaves are single
        tokens, the longest that match, since a token is its own encoding.
        """
        if len(data) > LEAF_BYTES and data not in self.ranks:
            half = LEAF_BYTES
            while 2 * half < len(data):
                half *= 2
            return self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))
        leaves = [token for _, token in self._leaves.iter_long(data.decode("latin-1"))]
        ids = leaves[:1]
        for token in leaves[1:]:
            ids = self.join(ids, [token])
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text.

        A space before another character always opens a piece, whatever stands before it.  So texts
        are cut there first, and the parts, mostly words, are looked up in a bounded cache.
        """
        first, *parts = text.split(" ")
        found = list(map(self._words.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if any(parts[i][:1] in SPACE_OR_END for i in missing):  # the space before these opens no piece
            first, *parts = self._opening_space.split(text)
            found = [None] * len(parts)
            missing = range(len(parts))
        for i in missing:
            found[i] = self._words.get(parts[i]) or self._encode_part(parts[i])
        return [*self._encode_pieces(first), *chain.from_iterable(found)]

    def _encode_pieces(self, text: str) -> tuple[int, ...]:
        known, ids = self._known, []
        for piece in self._pieces(text):
            found = known.get(piece)
            if found is None:
                found = tuple(self.encode_piece(piece.encode()))
                if len(piece) <= LEAF_BYTES:
                    if len(known) >= CACHE_ENTRIES:
                        known.clear()
                    known[piece] = found
            ids.extend(found)
        return tuple(ids)

    def _encode_part(self, part: str) -> tuple[int, ...]:
        if part.isalpha():  # one piece
            ids = tuple(self.encode_piece((" " + part).encode()))
        else:
            ids = self._encode_pieces(" " + part)
        if len(part) <= LEAF_BYTES:
            if len(self._words) >= CACHE_ENTRIES:
                self._words.clear()
            self._words[part] = ids
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


class Tokenizer:
    """Column functions for one vocabulary file.

    The driver reads the file and broadcasts it; its size (about a megabyte for 50,000 tokens) does
    not depend on the data.  A task builds its encoder when it starts and frees it, with all that it
    has cached, when it ends: Python workers live on, and what they keep takes an executor's memory.
    """

    def __init__(self, spark: SparkSession, vocabulary: str):
        with open(vocabulary, "rb") as file:
            lines = spark.sparkContext.broadcast(file.read())

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BytePairEncoder(read_ranks(lines.value))
            for texts in batches:
                yield _encoded(encoder, texts)

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BytePairEncoder(read_ranks(lines.value))
            for ids in batches:
                yield _decoded(encoder, ids)

        @arrow_udf("struct<ids:array<int>,bytes:binary>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BytePairEncoder(read_ranks(lines.value))
            for texts in batches:
                ids = _encoded(encoder, texts)
                yield pa.StructArray.from_arrays([ids, _decoded(encoder, ids)], ["ids", "bytes"])

        self._encode, self._decode, self._encode_and_decode = encode, decode, encode_and_decode

    def encode(self, text: Column) -> Column:
        """Token ids of a text, as ``array<int>``; a NULL or empty text has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of token ids, as ``binary``; NULL or no ids give no bytes."""
        return self._decode(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A text's token ids and the bytes these decode to, as a struct (ids, bytes).

        Spark evaluates ``decode(encode(text))`` beside ``encode(text)`` by encoding twice; this encodes once.
        """
        return self._encode_and_decode(text)


def _encoded(encoder: BytePairEncoder, texts: pa.Array) -> pa.Array:
    ids, offsets = array("i"), array("i", [0])
    for text in texts:
        ids.extend(encoder.encode(text.as_py() or ""))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(_int32(offsets), _int32(ids))


def _decoded(encoder: BytePairEncoder, ids: pa.Array) -> pa.Array:
    flat, offsets = ids.values.to_numpy(), ids.offsets.to_pylist()
    rows = (flat[start:stop].tolist() for start, stop in zip(offsets, offsets[1:]))
    return pa.array(map(encoder.decode, rows), pa.binary())


def _int32(values: array) -> pa.Array:
    return pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])
