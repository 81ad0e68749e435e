"""Near-duplicate texts by SimHash, compared through vertical bit planes.

A fingerprint has 64 bits, each the majority over the hashes of a text's word shingles.  Two texts are
linked when their fingerprints differ in at most three bits.  To compare one fingerprint with many at
once, plane b holds bit b of 64 fingerprints in each machine word.  Carry-save counters, also spread
over bit planes, add up the differing bits of all of them, and rows of words are abandoned once every
distance in them exceeds the radius.

Equal fingerprints are merged first.  If two fingerprints differ in at most three bits, at least one of
their four 16-bit parts is equal, so each part leads to a bucket.  Crowded buckets are divided again by
the other bits in the same way.  What still shares a bucket is compared in cells of bounded size.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from slicewise.llm.components import components
from slicewise.llm.workspace import stored

SHINGLE_WORDS = 3
SEED = 42

#: Differing bits up to which two fingerprints are linked, and the parts that this radius asks for.
RADIUS = 3
PARTS = RADIUS + 1

#: Fingerprints of one bucket that are compared together; larger buckets are compared in pairs of such shares.
CELL = 2048

#: Shingle hashes whose bits are counted at once.
_HASHES = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)

#: A fingerprint is frequent if more than one in this many rows has it; so there are never more of these.
FREQUENT = 1000


def fingerprint_of(text: bytes) -> int:
    """The fingerprint of a UTF-8 text as a signed number; 0 without words.

    A to Z are lower-cased, words are runs without ASCII white space, and repeated shingles count each
    time.  A text of fewer than three words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = map(b" ".join, zip(*(words[place:] for place in range(min(SHINGLE_WORDS, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, _HASHES):
        votes += _bits(hashes[start : start + _HASHES]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 bits for each 64-bit number, the lowest first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, as ``bigint``; a NULL text has that of an empty one."""

    @arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py() or b"") for text in texts], pa.int64())

    return hashed(text.cast("binary"))


def near_pairs(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all fingerprints that differ in at most three bits."""
    count = len(prints)
    bits = _bits(prints)
    padded = np.zeros((64, -(-count // 64) * 64), np.uint8)
    padded[:, :count] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits.T == 1, _ALL, np.uint64(0))  # inverts a plane for the rows whose bit is set

    # Places up to the row's own, and those of the padding, start out as too far.
    places = np.arange(padded.shape[1])
    closed = (places[None, :] <= np.arange(count)[:, None]) | (places >= count)
    over = np.packbits(closed, axis=1, bitorder="little").view(np.uint64)
    ones, twos, rows = np.zeros_like(over), np.zeros_like(over), np.arange(count)
    for plane in range(64):
        differs = planes[plane][None, :] ^ flips[plane][rows][:, None]
        carry = ones & differs
        ones ^= differs
        over |= twos & carry
        twos ^= carry
        if plane % 8 == 7:
            open_rows = (over != _ALL).any(axis=1)
            if not open_rows.all():
                rows, ones, twos, over = rows[open_rows], ones[open_rows], twos[open_rows], over[open_rows]
            if not len(rows):
                break
    near, others = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")) if len(rows) else (rows, rows)
    return rows[near], others


def spanning_links(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint the first position that links lead to; these say as much as all pairs."""
    left, right = near_pairs(prints)
    first = np.arange(len(prints))
    while len(left):
        lower = np.minimum(first[left], first[right])
        reached = first.copy()
        np.minimum.at(reached, first[left], lower)
        np.minimum.at(reached, first[right], lower)
        reached = reached[reached]
        if (reached == first).all():
            break
        first = reached
    return first


def _links_in_cells(prints: pa.Array, ids: pa.Array) -> pa.Array:
    """Links within each cell, between the ids of its fingerprints."""
    a, b, ends = [], [], [0]
    for cell, names in zip(prints, ids):
        names = names.values.to_numpy()
        first = spanning_links(cell.values.to_numpy())
        linked = np.flatnonzero(first != np.arange(len(first)))
        a.append(names[linked])
        b.append(names[first[linked]])
        ends.append(ends[-1] + len(linked))
    columns = [pa.array(np.concatenate([*side, np.empty(0, np.int64)])) for side in (a, b)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["a", "b"]))


def _part(place: int, width: int, shown: int, start: Column | int = 0) -> Column:
    """The top ``shown`` bits of part ``place`` of a fingerprint whose bits are first rotated by ``start``."""
    turned = F.expr("fingerprint") if isinstance(start, int) else F.call_function(
        "shiftleft", F.col("fingerprint"), start
    ).bitwiseOR(F.call_function("shiftrightunsigned", F.col("fingerprint"), 64 - start))
    return F.shiftrightunsigned(turned, place * width + width - shown).bitwiseAND(F.lit((1 << shown) - 1))


def _with_size(placed: DataFrame) -> DataFrame:
    return placed.join(placed.groupBy("bucket").agg(F.count("*").alias("size")), "bucket")


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of near fingerprints, enough to connect all that are near.

    ``prints`` holds distinct fingerprints with one id each.
    """
    count = prints.count()
    shown = min(16, max(0, math.ceil(math.log2(max(count, 1) / CELL))))
    width = 64 // PARTS
    parts = range(PARTS if shown else 1)
    buckets = F.array(*(F.struct(F.lit(part).alias("part"), _part(part, width, shown).alias("value"), F.lit(-1).alias("finer"), F.lit(0).cast("bigint").alias("rest")) for part in parts))
    placed = _with_size(prints.select("fingerprint", "id", F.explode(buckets).alias("bucket")))
    # The bucket's part is turned to the top; the 48 bits below it are parted in turn.
    turn = 64 - (F.col("bucket.part") + 1) * width
    finer = F.array(*(
        F.struct(F.col("bucket.part"), F.col("bucket.value"), F.lit(part).alias("finer"), _part(part, (64 - width) // PARTS, (64 - width) // PARTS, turn).alias("rest"))
        for part in range(PARTS)
    ))
    divided = placed.select("fingerprint", "id", F.explode(F.when(F.col("size") > CELL, finer).otherwise(F.array("bucket"))).alias("bucket"))
    shares = F.ceil(F.col("size") / CELL).cast("int")
    shared = _with_size(divided).where("size > 1").withColumns({"shares": shares, "share": F.pmod(F.xxhash64("fingerprint"), shares).cast("int")})
    met = shared.select("fingerprint", "id", "bucket", "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("other"))
    cell = (F.col("bucket"), F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high"))
    # Comparing costs more than the rows' size tells, so the number of tasks is fixed.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = met.select(*cell, F.struct("fingerprint", "id").alias("member")).repartition(tasks, "bucket", "low", "high")
    members = cells.groupBy("bucket", "low", "high").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    linked = arrow_udf(_links_in_cells, "array<struct<a:bigint,b:bigint>>")
    return members.select(F.inline(linked(F.col("members.fingerprint"), F.col("members.id"))))


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its fingerprint and the smallest id that links lead to.

    Returns (id, fingerprint, component_id); the fingerprint is a number.  Texts that are NULL, empty or
    without words share the fingerprint 0 and are linked like any others.  Rows with a NULL id are left
    out; rows that share an id are listed each, and any of them links that id.
    """
    named = documents.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    prints = stored(named.select("id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    # Ids that occur with several texts connect these.
    repeated = prints.groupBy("id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    own = prints.join(repeated.select("id"), "id").join(distinct.withColumnRenamed("id", "first"), "fingerprint")
    near = stored(links(distinct.select("fingerprint", "id")), "links")
    same = stored(own.select(F.col("id").alias("a"), F.col("first").alias("b")), "links")
    found = components(near.union(same), "a", "b").withColumnRenamed("node", "id")
    classes = stored(distinct.join(found, "id", "left").select("fingerprint", "copies", F.coalesce("component", "id").alias("component_id")), "classes")
    total = classes.agg(F.sum("copies")).first()[0] or 0
    # Copies of one text may be a large share of all rows; these meet their class without a shuffle.
    frequent = classes.where(F.col("copies") * FREQUENT > total).drop("copies")
    met = prints.join(F.broadcast(frequent), "fingerprint", "left")
    rest = met.where("component_id is null").drop("component_id").join(classes.drop("copies"), "fingerprint")
    columns = (F.col("id").alias(id), "fingerprint", "component_id")
    return met.where("component_id is not null").select(*columns).union(rest.select(*columns))
