"""Document fingerprints: one-permutation MinHash with densification and packed low bits.

Every word shingle is hashed once.  The top bits of a hash choose its bin and each bin keeps its
smallest hash.  An empty bin borrows from the first filled bin of its own fixed random order, so
that equal sets fill alike and every bin still matches with the sets' Jaccard similarity.  Only the
low bits of each bin are stored; the chance matches this causes are corrected when two fingerprints
are compared.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words per shingle.
SHINGLE_WORDS = 5

#: Bins of a fingerprint, a power of two, and the bits stored for each (one hexadecimal digit).
BIN_BITS = 8
BINS = 1 << BIN_BITS
STORED_BITS = 4

_SHIFT = 64 - BIN_BITS
_RANGE_BITS = 12
#: For each attempt, the distance (by exclusive or) from an empty bin to the bin it borrows from.
_BORROW = random.Random(1).sample(range(1, BINS), BINS - 1)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's word shingles; a text of fewer words is one shingle, an empty one has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda word: word != "")
    return _let(
        words,
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
                lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)),
            )
        ),
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: a hexadecimal digit per bin, or "" without words or for NULL."""
    # One marker per bin, above every hash of the bin; where it comes first, the bin is empty.
    markers = F.transform(
        F.sequence(F.lit(-(BINS // 2)), F.lit(BINS // 2 - 1)),
        lambda b: F.shiftleft(b.cast("bigint"), _SHIFT) + F.lit((1 << _SHIFT) - 1),
    )

    def smallest(hashes: Column) -> Column:
        firsts = F.filter(
            hashes,
            lambda h, i: (i == 0) | (F.shiftright(h, _SHIFT) != F.shiftright(F.get(hashes, i - 1), _SHIFT)),
        )
        return F.transform(firsts, lambda h: F.when(h.bitwiseAND((1 << _SHIFT) - 1) != (1 << _SHIFT) - 1, h))

    def digits(bins: Column) -> Column:
        def digit(own: Column, b: Column) -> Column:
            borrowed = (F.get(bins, b.bitwiseXOR(F.lit(step))) for step in _BORROW)
            # Each bin stores other bits, or bins that borrowed one hash would all match by one chance.
            bits = F.call_function("shiftright", F.coalesce(own, *borrowed), b % 11 * STORED_BITS)
            low = bits.bitwiseAND((1 << STORED_BITS) - 1)
            return F.substring(F.lit("0123456789abcdef"), low.cast("int") + 1, F.lit(1))

        return F.array_join(F.transform(bins, digit), "")

    return _let(
        shingle_hashes(text),
        lambda hashes: F.when(F.size(hashes) == 0, "").otherwise(
            _let(_let(F.sort_array(F.concat(hashes, markers)), smallest), digits)
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, corrected for chance matches of the stored bits.

    Two empty fingerprints are alike (1), an empty one is unlike any other (0).
    """
    pairs = F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: a == b)
    chance = 1 / (1 << STORED_BITS)
    matching = F.size(F.filter(pairs, lambda same: same)) / BINS
    estimate = F.greatest(F.lit(0.0), (matching - chance) / (1 - chance))
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(estimate)


def followers(ids: DataFrame, id: str, follower: str) -> DataFrame:
    """For each distinct non-NULL id the next lower one, and for the lowest the highest.

    Ids are ordered within ranges of 4096 numbers.  The lowest of a range is followed by the highest
    of the next lower range that has any, which is found in the same way among the range numbers.
    So no task orders more than 4096 ids together, however many there are.
    """
    numbers = ids.select(F.col(id).cast("bigint").alias("number")).where("number is not null").distinct()
    lowest, highest = numbers.agg(F.min("number"), F.max("number")).first()
    if lowest is None:
        return numbers.select(F.col("number").alias(id), F.col("number").alias(follower))
    below = _next_lower(numbers, lowest, highest)
    return below.select(F.col("number").alias(id), F.coalesce("below", F.lit(highest)).alias(follower))


def _next_lower(numbers: DataFrame, lowest: int, highest: int) -> DataFrame:
    """(number, below) for distinct numbers between two bounds; NULL below the lowest."""
    within = Window.partitionBy("range").orderBy(F.desc("number"))
    ranged = numbers.select("number", F.shiftright(F.col("number") - F.lit(lowest), _RANGE_BITS).alias("range"))
    inner = ranged.withColumn("below", F.lead("number").over(within))
    if (highest - lowest) >> _RANGE_BITS == 0:
        return inner.select("number", "below")
    tops = ranged.groupBy("range").agg(F.max("number").alias("top"))
    ranges = _next_lower(tops.select(F.col("range").alias("number")), 0, (highest - lowest) >> _RANGE_BITS)
    entries = ranges.join(tops.select(F.col("range").alias("below"), "top"), "below").select(F.col("number").alias("range"), "top")
    return inner.join(entries, "range", "left").select("number", F.coalesce("below", "top").alias("below"))
