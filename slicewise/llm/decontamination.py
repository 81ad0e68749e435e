"""Benchmark items that leaked into training documents.

The benchmark becomes a BM25 inverted index; every passage of every document is a query against it.
Scores are shares of the score that an item's own text would get, so one threshold fits items of any
length.  Block-max WAND skips blocks of items, then items, that cannot reach the threshold.  What is retrieved is
verified: a window of the passage, sized to the item, must hold most words of both the item's question
and its answer, its last sentence.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import accumulate, batched, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from slicewise.llm.workspace import stored

K1, B = 1.2, 0.75

#: Share of an item's own BM25 score from which a passage is looked at closely.
THRESHOLD = 0.6

#: Share of the words of the question, and of the answer, that a leak must hold.
OVERLAP = 0.8

#: Words of the window that must hold a leak, as a multiple of the item's: leaks may have words put in.
WINDOW = 2

#: Passages of a text that are compared with the block maxima at once.
PASSAGES = 256

#: Items per index, and indexes searched in one pass over the documents.  Only benchmarks beyond their
#: product need another pass, since what is sent to every executor must stay small; scores do not depend on it.
INDEX_ITEMS = 20_000
PASS_INDEXES = 10

#: Items per block.
BLOCK = 4

_WORDS = re.compile(r"[^\W_]+")
_SENTENCES = re.compile(r"(?<=[.!?])\s+")


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


class Statistics(NamedTuple):
    """What scores and passages need to know of a whole benchmark."""

    items: int
    #: Mean and largest number of words of an item.
    mean: float
    longest: int
    #: Items that hold a word, for the words of the items to index at least.
    frequency: dict[str, int]


def statistics_of(items: list[list[str]]) -> Statistics:
    lengths = [len(words) for words in items]
    frequency = Counter(word for words in items for word in set(words))
    return Statistics(len(items), sum(lengths) / max(len(items), 1), max(lengths, default=0), frequency)


def best_window(words: list[str], question: Counter, answer: Counter) -> tuple[float, float]:
    """Shares of the question's and the answer's words in the window of a passage that holds most of both."""
    sides = (question, answer)
    totals = [side.total() for side in sides]
    size = WINDOW * sum(totals)
    places = [(at, word) for at, word in enumerate(words) if word in question or word in answer]
    held, inside, first, best = Counter(), [0, 0], 0, (0.0, 0.0)
    for at, word in places:
        held[word] += 1
        for i, side in enumerate(sides):
            inside[i] += held[word] <= side[word]
        while places[first][0] <= at - size:
            gone = places[first][1]
            for i, side in enumerate(sides):
                inside[i] -= held[gone] <= side[gone]
            held[gone] -= 1
            first += 1
        shares = tuple(n / total if total else 1.0 for n, total in zip(inside, totals))
        best = max(best, shares, key=lambda x: (min(x), sum(x)))
    return best


class BenchmarkIndex:
    """Posting lists with block maxima over the items of a benchmark, or over a share of them.

    A share needs the statistics of the whole benchmark, so that its scores are those of one index.
    """

    def __init__(self, texts: list[str], statistics: Statistics | None = None):
        items = [words_of(text) for text in texts]
        count, mean, longest, frequency = statistics or statistics_of(items)
        self.parts = []
        for text, words in zip(texts, items):
            answer = words_of(_SENTENCES.split(text.strip())[-1])
            self.parts.append((Counter(words[: len(words) - len(answer)]), Counter(answer)))
        #: Passages overlap by the longest item, so that each item lies whole in one of them.
        self.step = max(32, longest)
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for item, words in enumerate(items):
            norm = K1 * (1 - B + B * len(words) / mean) if words else 1
            impacts = {
                word: math.log(1 + (count - frequency[word] + 0.5) / (frequency[word] + 0.5)) * n * (K1 + 1) / (n + norm)
                for word, n in Counter(words).items()
            }
            whole = sum(impacts.values())
            for word, impact in impacts.items():
                postings[word].append((item, impact / whole))
        self.terms = {word: term for term, word in enumerate(postings)}
        self.items = [[item for item, _ in listed] for listed in postings.values()]
        self.impacts = [[impact for _, impact in listed] for listed in postings.values()]
        self.most = [max(x) for x in self.impacts]
        # The largest impact of each term in each block of items, term by term.
        self.blocks = max(1, math.ceil(len(items) / BLOCK))
        maxima = [(item // BLOCK, impact) for listed in postings.values() for item, impact in listed]
        places = np.repeat(np.arange(len(self.items)), [len(x) for x in self.items]) * self.blocks
        keys, inverse = np.unique(places + np.array([b for b, _ in maxima], np.int64), return_inverse=True)
        self.block_max = np.zeros(len(keys))
        np.maximum.at(self.block_max, inverse, [impact for _, impact in maxima])
        self.block_of = keys % self.blocks
        self.block_start = np.searchsorted(keys, np.arange(len(self.items) + 1) * self.blocks)

    def search(self, terms: list[int], block: int) -> list[tuple[int, float]]:
        """Items of a block whose score for these distinct terms reaches the threshold (WAND).

        Cursors stand in item order.  The first item that enough of them could lift over the threshold
        is the pivot; all cursors before it skip ahead.
        """
        end, found = (block + 1) * BLOCK, []
        cursors = [[0, term, bisect_left(self.items[term], block * BLOCK)] for term in terms]
        while True:
            for cursor in cursors:
                listed = self.items[cursor[1]]
                cursor[0] = listed[cursor[2]] if cursor[2] < len(listed) else end
            cursors = sorted(cursor for cursor in cursors if cursor[0] < end)
            bounds = accumulate(self.most[term] for _, term, _ in cursors)
            pivot = next((cursor[0] for cursor, bound in zip(cursors, bounds) if bound >= THRESHOLD), None)
            if pivot is None:
                return found
            score = 0.0
            for cursor in cursors:
                if cursor[0] > pivot:
                    break
                listed = self.items[cursor[1]]
                cursor[2] = bisect_left(listed, pivot, cursor[2])
                if cursor[2] < len(listed) and listed[cursor[2]] == pivot:
                    score += self.impacts[cursor[1]][cursor[2]]
                    cursor[2] += 1
            if score >= THRESHOLD:
                found.append((pivot, score))

    def promising(self, terms: np.ndarray) -> list[tuple[int, int]]:
        """(passage, block) pairs whose block maxima sum to the threshold, for the words of a text.

        Passages are two steps long and start at every step.
        """
        passages = max(1, math.ceil(len(terms) / self.step) - 1)
        at = np.arange(len(terms)) // self.step
        size = len(self.items)
        known = terms >= 0
        keys = np.concatenate([at[known] * size + terms[known], (at[known] - 1) * size + terms[known]])
        keys = np.unique(keys[(keys >= 0) & (keys < passages * size)])
        passage, term = np.divmod(keys, size)
        counts = self.block_start[term + 1] - self.block_start[term]
        entries = np.arange(counts.sum()) + np.repeat(self.block_start[term] - np.cumsum(counts) + counts, counts)
        cells = np.repeat(passage * self.blocks, counts) + self.block_of[entries]
        bounds = np.bincount(cells, self.block_max[entries], passages * self.blocks)
        return [divmod(cell, self.blocks) for cell in np.flatnonzero(bounds >= THRESHOLD).tolist()]

    def leaks(self, text: str) -> list[tuple[int, float, float, float]]:
        """Leaked items of one text with their score and the overlaps with question and answer."""
        words = words_of(text)
        found: dict[int, tuple[int, float, float, float]] = {}
        if not self.items:
            return []
        for first in range(0, max(len(words) - self.step, 1), PASSAGES * self.step):
            part = words[first : first + (PASSAGES + 1) * self.step]
            terms = np.fromiter(map(self.terms.get, part, repeat(-1)), np.int64, len(part))
            for passage, block in self.promising(terms):
                span = slice(passage * self.step, (passage + 2) * self.step)
                held = Counter(part[span])
                for item, score in self.search([t for t in np.unique(terms[span]).tolist() if t >= 0], block):
                    if score <= found.get(item, (0, 0.0))[1]:
                        continue
                    # What the whole passage lacks, no window of it holds.
                    if any((side & held).total() < OVERLAP * side.total() for side in self.parts[item]):
                        continue
                    question, answer = best_window(part[span], *self.parts[item])
                    if min(question, answer) >= OVERLAP:
                        found[item] = (item, score, question, answer)
        return list(found.values())


def find_leaks(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns (id, item_id, score, question_overlap, answer_overlap).  ``benchmark`` has item_id and
    text; items without words, and NULL or empty texts, are never found.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    shares = max(1, math.ceil(items.count() / INDEX_ITEMS))
    if shares == 1:
        return _find(documents, items, [_index(items)], id, text)
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(shares))
    statistics = _statistics_by_share(items, share)
    indexes = (_index(items.where(share == i), statistics(i)) for i in range(shares))
    return reduce(DataFrame.union, (_find(documents, items, some, id, text) for some in batched(indexes, PASS_INDEXES)))


def _statistics_by_share(items: DataFrame, share: Column) -> Callable[[int], Statistics]:
    """Statistics of the whole benchmark, with the frequencies of the words in one share of it."""

    @arrow_udf("struct<length:int,words:array<string>>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = [words_of(text.as_py()) for text in texts]
        kind = pa.struct([("length", pa.int32()), ("words", pa.list_(pa.string()))])
        return pa.array([{"length": len(words), "words": sorted(set(words))} for words in rows], kind)

    counted = stored(items.select(share.alias("share"), measured("text").alias("item")).select("share", "item.*").where("length > 0"), "benchmark")
    total = counted.agg(F.count("*").alias("items"), F.avg("length").alias("mean"), F.max("length").alias("longest")).first()
    words = counted.select("share", F.explode("words").alias("word")).groupBy("word")
    frequency = words.agg(F.count("*").alias("items"), F.collect_set("share").alias("shares"))
    by_share = stored(frequency.select(F.explode("shares").alias("share"), "word", "items"), "benchmark-words")

    def of(i: int) -> Statistics:
        rows = by_share.where(F.col("share") == i).select("word", "items").collect()
        return Statistics(total["items"], total["mean"] or 0.0, total["longest"] or 0, dict(rows))

    return of


def _index(items: DataFrame, statistics: Statistics | None = None) -> tuple[list, BenchmarkIndex]:
    """Ids and index of at most about ``INDEX_ITEMS`` items."""
    rows = [row for row in items.orderBy("item_id", "text").collect() if words_of(row.text)]
    return [row.item_id for row in rows], BenchmarkIndex([row.text for row in rows], statistics)


def _find(documents: DataFrame, items: DataFrame, indexes: Iterable[tuple[list, BenchmarkIndex]], id: str, text: str) -> DataFrame:
    """Search several indexes in one pass over the documents."""
    # Sent one by one, so that none of the messages is large.
    sent = [documents.sparkSession.sparkContext.broadcast(index) for index in indexes]
    item_type = items.schema["item_id"].dataType
    measures = ("score", "question_overlap", "answer_overlap")
    kind = pa.list_(pa.struct([("item_id", to_arrow_type(item_type)), *((name, pa.float64()) for name in measures)]))

    @arrow_udf(f"array<struct<item_id:{item_type.simpleString()},score:double,question_overlap:double,answer_overlap:double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            found = ((ids[item], overlaps) for ids, index in (one.value for one in sent) for item, *overlaps in index.leaks(text))
            rows.append([{"item_id": item, **dict(zip(measures, overlaps))} for item, overlaps in found])
        return pa.array(rows, kind)

    return documents.select(F.col(id).alias(id), leaks(F.col(text)).alias("leaks")).select(id, F.inline("leaks"))
