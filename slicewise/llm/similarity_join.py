"""Similar documents by Jaccard similarity of word shingles, with adaptive multi-match prefixes.

Two sets with a similarity of at least t share at least one token among the first few of each, in
any common order; with prefixes longer by k they share at least k + 1.  Tokens are ordered by hash.
What a prefix costs is the number of documents its tokens lead to, so frequent tokens lead nowhere:
each document's prefix is lengthened until it asks for more matches than it has frequent tokens.
Boilerplate that very many documents share then never pairs them up.  Candidates are verified on
their whole sets.

Equal sets are joined once, through their smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from slicewise.llm.components import components
from slicewise.llm.workspace import stored

SHINGLE_WORDS = 5

#: Mix the hashes of a shingle's words, so that their order counts: an odd multiplier and a shift.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)

#: Similarity from which two documents are linked, as a whole percentage.
SIMILARITY_PERCENT = 80

#: A token found in more prefixes than this is frequent: it counts as a match but brings no candidates.
FREQUENT = 64

#: How far prefixes are lengthened at most: by this many tokens and a share of the set.  Documents with
#: still more frequent tokens are compared in a second pass.
EXTENSION = 12
EXTENSION_SHARE = 1 / 16

#: Counters (2 MB) that estimate how many sets hold a token.  They only order tokens: a shared counter costs
#: time, never a link.
COUNTERS = 1 << 18

#: Up to this many document ids (16 MB) are sent to all executors to pick out the texts to verify.
BROADCAST_IDS = 2_000_000


def shingles_of(text: bytes) -> np.ndarray:
    """Distinct word shingles of a UTF-8 text as sorted hashes.

    A to Z are lower-cased and words are runs without ASCII white space.  A text of fewer words is one
    shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - SHINGLE_WORDS + 1, 1)
    mixed = np.zeros(count, np.uint64)
    for place in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ hashes[place : place + count]) * _MULTIPLIER
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed.view(np.int64))


def shingles(text: Column) -> Column:
    """The distinct shingle hashes of each text as ``array<bigint>``; a NULL text has none."""

    @arrow_udf("array<bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        return _lists([shingles_of(text.as_py() or b"") for text in texts])

    return hashed(text.cast("binary"))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.empty(0, np.int64)])))


def _counts(sets: DataFrame) -> np.ndarray:
    """Per counter how many tokens of all sets fall to it: at least the number of sets that hold any one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "tokens"])

    found = sets.select("tokens").mapInArrow(count, "counter bigint, tokens bigint").groupBy("counter").agg(F.sum("tokens").alias("tokens"))
    found, counts = found.toArrow(), np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["tokens"].to_numpy()
    return counts


def _rarest_first(sets: DataFrame) -> Column:
    """The ``tokens`` of each set in one order common to all sets, in which rare tokens mostly come first."""
    shared = sets.sparkSession.sparkContext.broadcast(_counts(sets))

    @arrow_udf("array<bigint>")
    def ordered(sets: pa.Array) -> pa.Array:
        tokens = [one.values.to_numpy() for one in sets]
        return _lists([one[np.lexsort((one, shared.value[one & (COUNTERS - 1)]))] for one in tokens])

    return ordered("tokens")


def needed_overlap(size: Column) -> Column:
    """Tokens that a set of this size shares with any similar one, at least."""
    return F.ceil(size * SIMILARITY_PERCENT / 100)


def _prefix(size: Column) -> Column:
    return size - needed_overlap(size) + 1


def _extension(size: Column) -> Column:
    return F.floor(EXTENSION + size * EXTENSION_SHARE)


def _reach(size: Column) -> Column:
    """The extension of the largest similar set: as far as any partner's prefix asks for matches."""
    return _extension(F.ceil(size * 100 / SIMILARITY_PERCENT))


def _least_overlap(a_size: str, b_size: str) -> Column:
    """Tokens that two similar sets of these sizes share, at least."""
    return F.ceil((F.col(a_size) + F.col(b_size)) * SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT) - 1e-9)


def similar_groups(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of shingles and the smallest id that links lead to.

    Returns (id, n_shingles, component_id).  Documents without words are linked with nothing.  Rows
    with a NULL id are left out; rows that share an id are listed each and count as one document.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    tokens = texts.select("id", shingles(F.col("text")).alias("tokens")).withColumn("size", F.size("tokens"))
    sets = stored(
        tokens.select(
            "id",
            "size",
            F.xxhash64("tokens", "size").alias("set"),
            F.slice("tokens", 1, (_prefix(F.col("size")) + _reach(F.col("size"))).cast("int")).alias("prefix"),
        ),
        "sets",
    )
    firsts = stored(sets.where("size > 0").groupBy("set", "size").agg(F.min("id").alias("first")), "firsts")
    postings = _postings(sets, firsts)
    prefixes = stored(_prefix_lengths(postings), "prefixes")
    crowded = prefixes.where("matches is null").select("id")
    links = _verified(texts, _candidates(postings, prefixes)).union(_crowded_links(texts, crowded))
    copies = sets.where("size > 0").join(firsts, ["set", "size"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.union(copies), "a", "b").withColumnRenamed("node", "id")
    return sets.join(found, "id", "left").select(
        F.col("id").alias(id), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _postings(sets: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places (id, size, token, at) of the prefix tokens that several different sets hold, and their ``uses``."""
    listed = sets.where("size > 0").select("set", "size", F.posexplode("prefix").alias("at", "token"))
    # Most tokens occur in one set only; these go before anything is joined.
    shared = listed.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high")
    met = listed.join(shared.select("token"), "token").dropDuplicates(["token", "set", "size"]).join(firsts, ["set", "size"])
    met = stored(met.select(F.col("first").alias("id"), "size", "token", "at"), "postings")
    return met.join(met.groupBy("token").agg(F.count("*").alias("uses")), "token")


def _prefix_lengths(postings: DataFrame) -> DataFrame:
    """Per document the ``matches`` its prefix asks for, its ``end`` and its number of ``frequent`` tokens.

    Of the possible prefixes the one that asks for most infrequent tokens is taken.  ``matches`` is
    NULL where frequent tokens fill every prefix within the extension; then the longest is used, which
    holds what larger partners ask for.
    """
    places = postings.groupBy("id", "size").agg(F.collect_list(F.when(F.col("uses") > FREQUENT, F.col("at"))).alias("places"))
    size, base = F.col("size"), _prefix(F.col("size"))

    def option(matches: Column) -> Column:
        end = base + matches - 1
        frequent = F.size(F.filter("places", lambda at: at < end))
        return F.struct((matches - frequent).alias("needed"), matches.alias("matches"), end.alias("end"), frequent.alias("frequent"))

    longest = F.least(_extension(size) + 1, needed_overlap(size))
    best = F.array_max(F.transform(F.sequence(F.lit(1).cast("bigint"), longest), option))
    return places.withColumn("best", best).select(
        "id", F.when(F.col("best.needed") > 0, F.col("best.matches")).alias("matches"), "best.needed",
        F.when(F.col("best.needed") > 0, F.col("best.end")).otherwise(F.least(base + _reach(size), size)).alias("end"),
        F.when(F.col("best.needed") > 0, F.col("best.frequent")).otherwise(F.size("places")).alias("frequent"),
    )


def _candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs that share enough infrequent prefix tokens.

    They hold what the shorter of the two prefixes asks for, and, with all frequent tokens and all
    tokens after the prefixes, they could reach the overlap that similar sets have.
    """
    used = postings.where(F.col("uses") <= FREQUENT).join(prefixes, "id").where("at < end")
    columns = ("id", "size", "matches", "needed", "end", "frequent")
    side = lambda name: used.select("token", *(F.col(c).alias(f"{name}_{c}") for c in columns))
    pairs = side("a").join(side("b"), "token").where(
        "a_id < b_id and (a_matches is not null or b_matches is not null)"
        f" and 100 * least(a_size, b_size) >= {SIMILARITY_PERCENT} * greatest(a_size, b_size)"
    )
    a_shorter = F.coalesce(F.col("a_matches") <= F.col("b_matches"), F.col("a_matches").isNotNull())
    needed = F.when(a_shorter, F.col("a_needed")).otherwise(F.col("b_needed"))
    after = F.greatest(F.col("a_size") - F.col("a_end"), F.col("b_size") - F.col("b_end"))
    hidden = after + F.least("a_frequent", "b_frequent")
    met = pairs.groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b")).agg(
        F.count("*").alias("met"), F.max(F.greatest(needed, _least_overlap("a_size", "b_size") - hidden)).alias("needed")
    )
    return met.where("met >= needed").select("a", "b")


def _crowded_links(texts: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links that join up the documents made of frequent tokens, found by their rarest tokens.

    Such documents are mostly near copies of each other, so not all pairs are formed.  First each one
    is compared with the leading document of each of its tokens; then only pairs that these links
    leave apart are compared.
    """
    sets = stored(_sets_of(texts, crowded), "crowded")
    # The first token that two sets share has none in common before it, and enough tokens from there on.
    rare = sets.select("id", F.size("tokens").alias("size"), _rarest_first(sets).alias("tokens"))
    rare = rare.select("id", "size", F.posexplode(F.slice("tokens", 1, _prefix(F.col("size")).cast("int"))).alias("at", "token"))
    places = stored(rare.select("id", "size", "token", (F.col("size") - F.col("at")).alias("left")), "places")
    leaders = places.groupBy("token").agg(F.min("id").alias("b"))
    first = _verified(texts, places.join(leaders, "token").where("id <> b").select(F.col("id").alias("a"), "b"))
    first = stored(first, "links")
    apart = places.join(components(first, "a", "b").withColumnRenamed("node", "id"), "id", "left")
    apart = stored(apart.withColumn("component", F.coalesce("component", "id")), "places")
    side = lambda name: apart.select("token", *(F.col(c).alias(f"{name}_{c}") for c in ("id", "size", "left", "component")))
    pairs = side("a").join(side("b"), "token").where(
        (F.col("a_id") < F.col("b_id"))
        & (F.col("a_component") != F.col("b_component"))
        & (F.least("a_left", "b_left") >= _least_overlap("a_size", "b_size"))
    )
    return first.union(_verified(texts, pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))))


def _sets_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the given documents."""
    ids = ids.distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return texts.join(ids, "id", "left_semi").select("id", shingles(F.col("text")).alias("tokens"))


def _verified(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidate pairs whose sets are similar enough."""
    candidates = stored(candidates.distinct(), "candidates")
    sets = stored(_sets_of(texts, candidates.select(F.explode(F.array("a", "b")).alias("id"))), "candidate-sets")
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("b_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    either = F.size("a_tokens") + F.size("b_tokens") - both
    return candidates.join(left, "a").join(right, "b").where(100 * both >= SIMILARITY_PERCENT * either).select("a", "b")
