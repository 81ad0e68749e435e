"""Web pages as WARC archives with a two-level capture index.

Each task writes one archive of compressed records.  Pages with equal payloads are stored once; the
others become revisit records.  The index lists captures by reversed-host URL key in compressed
blocks; a sparse directory holds the first and last capture of each block.  A lookup searches the
directory by key and page, then one block, and reads only the byte range of its record.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.workspace import stored

#: Equal payloads are stored once from this many bytes on.
REVISIT_BYTES = 1000

#: Captures per index block.
BLOCK_CAPTURES = 512

#: Compressed bytes of records that one task reads, on average.
READ_BYTES = 32 << 20

#: What a revisit record's missing payload means: it equals that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "page_id bigint, url_key string, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels reversed, then the path; NULL has the empty key."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)(.*)$"
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2))


def plan_records(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to): of equal long payloads all but the largest id refer to that one."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = stored(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")), "digests")
    responses = digests.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    planned = digests.join(responses.where("n > 1"), "digest", "left")
    return planned.select("page_id", "digest", F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to"))


def _record(page_id: int, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = REVISIT_PROFILE
        payload = b""
    headers["Content-Length"] = str(len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return _compress(head.encode() + payload + b"\r\n\r\n")


def _compress(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def _file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI and the path within it; Hadoop writes local URIs as ``file:/``."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _new_file(folder: str, suffix: str) -> tuple[FileSystem, str]:
    """A file name that no other attempt of a task uses; files of failed attempts are never listed."""
    system, root = _file_system(folder)
    system.create_dir(root)
    return system, f"{root}/{uuid.uuid4().hex}{suffix}"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files under ``folder``; returns the capture list.

    A NULL html is an empty payload.  Rows without a page id are left out; of rows that share one, any
    one is written.  All records carry the time of this call.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").where("page_id is not null").dropDuplicates(["page_id"])
    records = pages.join(plan_records(pages), "page_id").select(
        "page_id", "url", url_key(F.col("url")).alias("url_key"), "digest", "refers_to",
        F.when(F.col("refers_to").isNull(), F.coalesce("html", F.lit(""))).cast("binary").alias("payload"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _new_file(folder, ".warc.gz")
        offset = 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                captures = []
                for row in batch.to_pylist():
                    data = _record(row["page_id"], row["url"], row["digest"], row["refers_to"], row["payload"] or b"", date)
                    out.write(data)
                    captures.append((row["page_id"], row["url_key"], path, offset, len(data)))
                    offset += len(data)
                yield _batch(captures, ("page_id", "url_key", "file", "offset", "length"), _CAPTURE)

    return stored(records.mapInArrow(write, CAPTURES), "captures")


_CAPTURE = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())


def _batch(rows: list[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


class CaptureIndex:
    """Captures by URL key in compressed blocks under ``folder``, with a sparse directory of them."""

    DIRECTORY = "first_key string, first_page bigint, last_key string, last_page bigint, file string, offset bigint, length bigint"

    def __init__(self, folder: str):
        self.blocks, self.directory = f"{folder}/blocks", f"{folder}/directory"

    def build(self, captures: DataFrame) -> None:
        """Sort the captures by key and write blocks and directory."""
        blocks = self.blocks

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, path = _new_file(blocks, ".idx")
            offset = 0
            with system.open_output_stream(path, compression=None) as out:
                for batch in batches:
                    entries = []
                    for start in range(0, batch.num_rows, BLOCK_CAPTURES):
                        rows = batch.slice(start, BLOCK_CAPTURES).to_pylist()
                        data = _compress("\n".join(json.dumps(list(row.values())) for row in rows).encode())
                        out.write(data)
                        entries.append((*_place(rows[0]), *_place(rows[-1]), path, offset, len(data)))
                        offset += len(data)
                    yield _batch(entries, ("first_key", "first_page", "last_key", "last_page", "file", "offset", "length"), (pa.string(), pa.int64(), pa.string(), pa.int64(), *_CAPTURE[2:]))

        ordered = captures.select("url_key", "page_id", "file", "offset", "length").repartitionByRange("url_key", "page_id")
        ordered.sortWithinPartitions("url_key", "page_id").mapInArrow(write, self.DIRECTORY).write.parquet(self.directory)

    def find(self, wanted: DataFrame) -> DataFrame:
        """Captures of the wanted pages (page_id, url_key); pages that were never captured are missing.

        Lookups are sorted, so each task reads the part of the directory between its keys and every
        block once.
        """
        directory = self.directory

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                if batch.num_rows:
                    lookups = batch.to_pylist()
                    entries = _entries(directory, _place(lookups[0]), _place(lookups[-1]))
                    last = [(entry["last_key"], entry["last_page"]) for entry in entries]
                    at, captures = -1, {}
                    for place in map(_place, lookups):
                        block = bisect_left(last, place)
                        if block == len(entries) or (entries[block]["first_key"], entries[block]["first_page"]) > place:
                            continue
                        if block != at:
                            at, captures = block, _read_block(entries[block])
                        if capture := captures.get(place):
                            found.append((place[1], place[0], *capture))
                yield _batch(found, ("page_id", "url_key", "file", "offset", "length"), _CAPTURE)

        ordered = wanted.select("url_key", "page_id").where("page_id is not null").repartitionByRange("url_key", "page_id")
        return ordered.sortWithinPartitions("url_key", "page_id").mapInArrow(search, CAPTURES)


def _place(capture: dict) -> tuple[str, int]:
    """Where a capture stands in the index; strings compare here as their UTF-8 does in Spark."""
    return capture["url_key"], capture["page_id"]


def _entries(directory: str, low: tuple[str, int], high: tuple[str, int]) -> list[dict]:
    """Directory entries whose blocks may hold captures between two places, in order."""
    key, page = pc.field("last_key"), pc.field("last_page")
    reaches_low = (key > low[0]) | ((key == low[0]) & (page >= low[1]))
    key, page = pc.field("first_key"), pc.field("first_page")
    starts_by_high = (key < high[0]) | ((key == high[0]) & (page <= high[1]))
    system, root = _file_system(directory)
    table = ds.dataset(root, filesystem=system, format="parquet").to_table(filter=reaches_low & starts_by_high)
    return table.sort_by([("first_key", "ascending"), ("first_page", "ascending")]).to_pylist()


def _read_block(entry: dict) -> dict[tuple[str, int], tuple[str, int, int]]:
    system, path = _file_system(entry["file"])
    with system.open_input_file(path) as file:
        lines = zlib.decompress(file.read_at(entry["length"], entry["offset"]), wbits=31).decode().split("\n")
    return {(key, page): (file, offset, length) for key, page, file, offset, length in map(json.loads, lines)}


def read_records(captures: DataFrame) -> DataFrame:
    """Records of the given captures, read by byte range, file by file in order of offset.

    The captures are spread over as many tasks as their total length asks for.
    ``payload_digest`` is computed from what was read; for a revisit record it is the recorded one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    system, path = _file_system(row["file"])
                    name, file = row["file"], system.open_input_file(path)
                data = zlib.decompress(file.read_at(row["length"], row["offset"]), wbits=31)
                head, _, body = data.partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                payload = body[: int(headers["Content-Length"])]
                refers_to = headers.get("WARC-Refers-To")
                digest = hashlib.sha1(payload).hexdigest() if refers_to is None else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                page_id = int(headers["WARC-Record-ID"].strip("<>").rpartition(":")[2])
                source = int(refers_to.strip("<>").rpartition(":")[2]) if refers_to else None
                records.append((page_id, headers["WARC-Type"], source, digest, payload))
            yield _batch(
                records,
                ("page_id", "record_type", "refers_to", "payload_digest", "payload"),
                (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()),
            )

    captures = stored(captures, "captures")
    tasks = math.ceil((captures.agg(F.sum("length")).first()[0] or 1) / READ_BYTES)
    return captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)
