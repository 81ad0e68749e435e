"""How far the sources of a language diverge in their use of words.

Every source of a language is compared with every other over all of the language's common terms.  The
work is a cube: two axes of source blocks and one of term blocks.  Each task owns cells (source block,
source block, term block) and gets the two slices of smoothed term shares that meet there; a slice is
replicated once per source block.  Cells hold partial divergences, which are summed along the term axis.
So neither one language's vocabulary nor its number of sources has to fit in one task.

All shares are whole numbers, in billionths, so that results do not depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.llm.workspace import stored

#: A language keeps the terms that occur in at least this many of its documents.
TERM_DOCUMENTS = 30

#: Added to every term's count, so that unseen terms have a share too.
SMOOTHING = 5

#: Terms and sources of one block, on average.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 32

#: Distinct terms that one task counts before it passes them on.
COUNTED_TERMS = 500_000

#: Lower-cases A to Z and blanks every other ASCII character but letters; other characters are kept.
_TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)).lower()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) over all texts; a NULL column counts as ''.

    Terms are runs of letters and non-ASCII characters.  Each (lang, source) also has a row whose term is
    NULL, with its number of documents, so that sources without terms are known.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        waiting = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = lang.as_py(), source.as_py()
                terms = text.as_py().translate(_TERM_BYTES).split()
                waiting -= len(counts[group])
                counts[group].update(terms)
                waiting += len(counts[group])
                holders[group].update({None, *terms})
                if waiting > COUNTED_TERMS:
                    yield from _count_batches(counts, holders)
                    counts.clear()
                    holders.clear()
                    waiting = 0
        yield from _count_batches(counts, holders)

    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    partial = texts.mapInArrow(counted, "lang string, source string, term string, occurrences bigint, documents bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _count_batches(counts: dict, holders: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), documents in holders.items():
        occurrences = counts[lang, source]
        columns = [
            pa.array([lang] * len(documents), pa.string()),
            pa.array([source] * len(documents), pa.string()),
            pa.array(documents.keys(), pa.binary()).cast(pa.string()),
            pa.array([occurrences[term] for term in documents], pa.int64()),
            pa.array(documents.values(), pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "documents"])


def _share(occurrences: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one."""
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (occurrences + SMOOTHING).cast("decimal(19,0)")
    below = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(19,0)")
    return F.call_function("div", above, below) + 1


class TermShares:
    """Smoothed term shares of every source and language, ready to be compared."""

    def __init__(self, documents: DataFrame):
        counts = stored(term_counts(documents), "term-counts")
        words = counts.where("term is not null")
        common = words.groupBy("lang", "term").agg(F.sum("occurrences").alias("in_lang"), F.sum("documents").alias("documents"))
        common = stored(common.where(F.col("documents") >= TERM_DOCUMENTS).drop("documents"), "terms")
        # Stored, so that Spark knows the size of this small table and joins it without a shuffle by language.
        langs = stored(common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total")), "langs")
        used = words.drop("documents").join(common, ["lang", "term"]).join(langs, "lang")
        self.used = stored(used, "used-terms")
        totals = self.used.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
        sources = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        sources = sources.fillna(0, ["terms", "lang_total", "total"])
        #: (lang, source, terms, total, unseen): the unseen terms' share in each source.
        self.sources = stored(sources.withColumn("unseen", _share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms"))), "sources")
        self.common = common.join(langs.select("lang", "terms"), "lang")
        #: (lang, source, term, share, lang_share) of every common term that occurs in a source.
        self.shares = self.used.join(self.sources.select("lang", "source", "total"), ["lang", "source"]).select(
            "lang", "source", "term", "terms",
            _share(F.col("occurrences"), F.col("total"), F.col("terms")).alias("share"),
            _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        )

    def typical_terms(self, count: int) -> DataFrame:
        """(lang, source, item, value, rank): terms that a source uses more than its language does."""
        excess = F.col("share") - F.col("lang_share")
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        typical = self.shares.where(excess > 0).select("lang", "source", F.col("term").alias("item"), excess.alias("value"))
        return typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def divergences(self) -> DataFrame:
        """(lang, source, item, value, rank): every other source of the language, the most divergent first.

        The value sums the differences of all common terms' shares; it is 0 where there are none.
        """
        cells = _slices(self).groupBy("lang", "low", "high", "term_block")
        partial = cells.applyInArrow(_cell_divergences, "lang string, source string, item string, value bigint")
        summed = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
        both = summed.select("lang", "value", F.inline(sides))
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return both.select("lang", "source", "item", "value", F.row_number().over(order).alias("rank"))


def _blocks(size: Column, per_block: int) -> Column:
    return F.greatest(F.ceil(size / per_block), F.lit(1)).cast("int")


def _slices(shares: TermShares) -> DataFrame:
    """Each source's shares in one term block, once for every cell (low, high, term_block) they meet in."""
    term_block = F.pmod(F.xxhash64("term"), _blocks(F.col("terms"), BLOCK_TERMS)).cast("int").alias("term_block")
    places = Window.partitionBy("lang", "term_block")
    placed = shares.common.select("lang", "term", term_block).select(
        "lang", "term", "term_block", (F.row_number().over(places.orderBy("term")) - 1).alias("at")
    )
    placed = stored(placed, "places")
    widths = placed.groupBy("lang", "term_block").agg(F.count("*").alias("width"))
    seen = shares.shares.select("lang", "source", "term", "share").join(placed, ["lang", "term"])
    seen = seen.groupBy("lang", "source", "term_block").agg(F.collect_list(F.struct("at", "share")).alias("seen"))

    counts = shares.sources.groupBy("lang").agg(F.count("*").alias("sources"))
    blocks = _blocks(F.col("sources"), BLOCK_SOURCES)
    sources = shares.sources.join(counts, "lang").select(
        "lang", "source", "unseen", blocks.alias("blocks"), F.pmod(F.xxhash64("source"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), _blocks(F.col("terms"), BLOCK_TERMS) - 1)).alias("term_block"),
    )
    slices = sources.join(widths, ["lang", "term_block"], "left").join(seen, ["lang", "source", "term_block"], "left")
    return slices.select(
        "lang", "source", "unseen", "block", "term_block", F.coalesce("width", F.lit(0)).alias("width"),
        F.col("seen.at").alias("at"), F.col("seen.share").alias("share"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def _cell_divergences(cell: pa.Table) -> pa.Table:
    """Differences between the sources of a cell's two blocks, summed over its terms."""
    names, blocks = cell["source"].to_pylist(), cell["block"].to_numpy()
    order = sorted(range(len(names)), key=lambda row: (blocks[row], names[row].encode()))
    shares = np.repeat(cell["unseen"].to_numpy()[:, None], cell["width"][0].as_py(), axis=1)
    for row, (at, share) in enumerate(zip(cell["at"], cell["share"])):
        if at.is_valid:
            shares[row, at.values.to_numpy()] = share.values.to_numpy()
    shares, blocks = shares[order], blocks[order]
    names = [names[row] for row in order]
    within = cell["low"][0].as_py() == cell["high"][0].as_py()
    first = int((blocks == blocks[0]).sum())
    left, right, values = [], [], []
    if within or first < len(names):  # the other block may be empty
        for row in range(first):
            start = row + 1 if within else first
            values.append(np.abs(shares[start:] - shares[row]).sum(axis=1))
            left += [names[row]] * (len(names) - start)
            right += names[start:]
    values = np.concatenate([np.empty(0, np.int64), *values])
    lang = pa.array([cell["lang"][0].as_py()] * len(left), pa.string())
    return pa.table([lang, pa.array(left, pa.string()), pa.array(right, pa.string()), pa.array(values)], ["lang", "source", "item", "value"])
