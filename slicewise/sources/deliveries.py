"""Deliveries of one feed whose columns differ from file to file.

Reading such files together by one schema loses data without an error: a column that one file names
differently, or lacks, reads as NULL there.  So files are grouped by their own columns, each group is
brought to the feed's usual names, and the groups are put together by name.  There are as many scans as
different sets of columns, however many files there are.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Accepted source columns for each column, the feed's usual name first.
PLAYER_ALIASES = {
    "recent_team": ("recent_team", "team"),
    "opponent_team": ("opponent_team", "opponent"),
}

#: File footers read at once on the driver.
FOOTER_READS = 16


@dataclass(frozen=True)
class Deliveries:
    """What a set of files holds: the lines of usable files, and the files refused."""

    lines: DataFrame | None
    refused: tuple[str, ...]


def leftmost(columns: Sequence[str], candidates: Iterable[str]) -> str | None:
    """The first column that is one of the candidates."""
    wanted = set(candidates)
    return next((column for column in columns if column in wanted), None)


def typed(frame: DataFrame, declared: T.StructType) -> DataFrame:
    """The frame with known columns in their declared types; a value that does not fit becomes NULL."""
    known = {field.name: field.dataType for field in declared.fields}
    return frame.select(
        *(
            frame[f"`{field.name}`"].try_cast(known[field.name]).alias(field.name)
            if known.get(field.name, field.dataType) != field.dataType
            else frame[f"`{field.name}`"]
            for field in frame.schema.fields
        )
    )


def files_by_schema(spark: SparkSession, files: Sequence[str], root: str | None = None) -> list[tuple[T.StructType, list[str]]]:
    """The files grouped by their own columns.  ``root`` is where their partition folders start."""
    reader = spark.read if root is None else spark.read.option("basePath", root)
    with ThreadPoolExecutor(FOOTER_READS) as pool:
        schemas = pool.map(lambda file: reader.parquet(file).schema, files)
        groups = defaultdict(list)
        for file, schema in zip(files, schemas):
            groups[schema.json()].append(file)
    return [(T.StructType.fromJson(json.loads(key)), names) for key, names in groups.items()]


def _usual_names(frame: DataFrame) -> DataFrame:
    """Team, opponent and display name under the feed's usual names, as one group of files has them.

    Where a name and its alias are both there, the leftmost counts.  Files without a display name give
    their short name instead.
    """
    columns = frame.columns
    renamed = {}
    for usual, names in PLAYER_ALIASES.items():
        source = leftmost(columns, names)
        renamed[usual] = F.col(source) if source else F.lit(None).cast("string")
    source = leftmost(columns, ["player_display_name"]) or leftmost(columns, ["player_name"])
    renamed["player_display_name"] = F.col(source) if source else F.lit(None).cast("string")
    aliases = {name for names in PLAYER_ALIASES.values() for name in names}
    kept = [F.col(f"`{name}`") for name in columns if name not in aliases | {"player_display_name"}]
    return frame.select(*kept, *(column.alias(name) for name, column in renamed.items()))


def read_deliveries(spark: SparkSession, files: Sequence[str], declared: T.StructType, required: str, root: str | None = None) -> Deliveries:
    """Lines of all files that have the ``required`` column, by name; the other files are refused whole."""
    accepted, refused = [], []
    for schema, names in files_by_schema(spark, sorted(files), root):
        if required not in schema.fieldNames():
            refused += names
            continue
        reader = spark.read.schema(schema)
        frame = (reader if root is None else reader.option("basePath", root)).parquet(*names)
        accepted.append(typed(frame, declared))
    if len(accepted) > 1:
        accepted = [reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), map(_usual_names, accepted))]
    return Deliveries(accepted[0] if accepted else None, tuple(sorted(refused)))
