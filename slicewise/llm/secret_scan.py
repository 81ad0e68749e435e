"""Secrets in versioned content, scanned once per distinct blob.

Every version of every path is addressed by the hash of its content.  A ledger records which blobs
were scanned under which version of the rules, with their findings, so a later run only scans what
is new: unseen content, or all content under changed rules.  Findings are joined back to every path
that held the blob.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.spans import SPANS, Span, ordered, find_spans

#: Raise this whenever a rule changes; stored findings of other versions are not used.
RULES_VERSION = 1

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key_block", "bearer")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----")
BEARER = re.compile(r"\bBearer [A-Za-z0-9._~+/-]{20,}=*")


def find_in_text(text: str) -> list[Span]:
    """All findings of one text, by start and kind."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12)
    spans += (("access", *m.span()) for m in ACCESS.finditer(text))
    spans += (("hex", *m.span()) for m in HEX.finditer(text))
    if "-----BEGIN " in text:
        spans += (("key_block", *m.span()) for m in KEY_BLOCK.finditer(text))
    if "Bearer " in text:
        spans += (("bearer", *m.span()) for m in BEARER.finditer(text))
    return ordered(spans, KINDS)


class BlobLedger:
    """Findings per scanned blob, stored as Parquet under ``path`` by rule version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """Scanned blobs of the current rules, once each: ``blob`` and ``spans``.

        Runs at the same time may both scan a blob; their findings are equal.
        """
        schema = f"blob string, spans {SPANS}"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/rules={RULES_VERSION}/*").dropDuplicates(["blob"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def scan(self, contents: DataFrame) -> None:
        """Scan the blobs of ``contents`` (blob, text) that the ledger lacks, each once.

        Every run appends a folder of its own, so a stopped run leaves nothing half-written: its
        folder has no rows until it commits, and the next run scans the same blobs again.
        """
        # Copies of a blob go first, already where they are read, so that many of them never meet in one task.
        unseen = contents.dropDuplicates(["blob"]).join(self.read().select("blob"), "blob", "left_anti")
        unseen.select("blob", find_spans(find_in_text, F.col("text")).alias("spans")).write.parquet(
            f"{self.path}/rules={RULES_VERSION}/run={uuid.uuid4().hex}"
        )


def scan_versions(versions: DataFrame, ledger: BlobLedger, text: str = "text") -> DataFrame:
    """Findings of every version, with the ledger brought up to date first.

    Returns the columns of ``versions`` other than the text, plus ``blob`` (the content's SHA-256)
    and ``spans``; columns already so named are replaced.  A NULL text counts as empty.  Repeated
    rows stay.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(content, 256)
    ledger.scan(versions.select(blob.alias("blob"), content.alias("text")))
    found = ledger.read().where(F.size("spans") > 0)
    paths = versions.drop("spans", "blob").withColumn("blob", blob).drop(text)
    none = F.array().cast(SPANS)
    return paths.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none))
