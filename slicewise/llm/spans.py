"""Spans found in texts: building them in Arrow batches and summarising them in Spark.

A span is ``struct<kind string, start int, end int>``; offsets are code points and the end is
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def find_spans(find: Callable[[str], Iterable[Span]], text: Column) -> Column:
    """Apply a function over one text to a column, as span arrays; a NULL text has no spans."""

    @arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        kinds: list[str] = []
        starts: list[int] = []
        ends: list[int] = []
        offsets = [0]
        for text in texts:
            for kind, start, end in find(text.as_py() or ""):
                kinds.append(kind)
                starts.append(start)
                ends.append(end)
            offsets.append(len(kinds))
        spans = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            names=["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)

    return found(text)


def ordered(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by the order in which ``kinds`` lists their kind."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))


def of_kinds(spans: Column, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
