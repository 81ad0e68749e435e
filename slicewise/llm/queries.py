"""Corpus jobs over a folder of landed tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm import personal_data, secret_scan
from slicewise.llm.bpe import Tokenizer
from slicewise.llm.conversations import format_conversations
from slicewise.llm.decontamination import find_leaks
from slicewise.llm.divergence import TermShares
from slicewise.llm.fingerprints import fingerprint, followers, likeness
from slicewise.llm.licenses import find_licenses
from slicewise.llm.personal_data import find_personal_data
from slicewise.llm.quality import THRESHOLD, QualityModel, fit, statistics
from slicewise.llm.secret_scan import BlobLedger, scan_versions
from slicewise.llm.simhash import near_duplicates
from slicewise.llm.similarity_join import similar_groups
from slicewise.llm.spans import count_kind, of_kinds, span_text
from slicewise.llm.web_archive import CaptureIndex, read_records, url_key, write_archives
from slicewise.llm.whitening import fit_whitening, fixed_point, is_usable
from slicewise.llm.workspace import new_folder, ship_package, stored

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Terms reported for each source, at most.
TYPICAL_TERMS = 50


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = _table(spark, folder, "documents").select("doc_id", tokenizer.encode_and_decode(F.col("text")).alias("encoded"))
    return encoded.select(
        "doc_id",
        F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("encoded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("encoded.bytes", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for secrets through a new blob ledger; counts and spans per document."""
    ledger = BlobLedger(spark, new_folder(spark, "secrets"))
    found = scan_versions(_table(spark, folder, "documents").select("doc_id", "text"), ledger)
    return _span_summary(found.select("doc_id", "spans"), secret_scan.KINDS[:3])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document; counts and spans per document."""
    found = _table(spark, folder, "documents").select("doc_id", find_personal_data(F.col("text")).alias("spans"))
    return _span_summary(found, personal_data.KINDS[:4])


def _span_summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """A count for each of ``kinds``, the digest of their spans, and the text of all spans."""
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_text(of_kinds(spans, kinds)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with their places; documents without any have an empty list."""
    documents = _table(spark, folder, "documents")
    return documents.select("doc_id", "source", find_licenses(F.col("text")).alias("licenses"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model fitted on the labelled documents not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", statistics(F.col("text")).alias("statistics"))
    measured = stored(documents.withColumn("held_out", held_out(F.col("doc_id"))), "quality")
    model = fit_quality(measured.where(~F.col("held_out")), _table(spark, folder, "labels"))
    score = model.score(F.col("statistics"))
    return measured.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to measure accuracy: a quarter, by hash."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality(measured: DataFrame, labels: DataFrame) -> QualityModel:
    examples = measured.select("doc_id", "statistics").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return fit(examples, allow_missing=True)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last third opens the next document instead.

    Shows how fingerprints react to edits: the likeness of each document to its edited copy and to
    the next document, in descending order of id.  Texts move once by id, plus the parts borrowed.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = followers(documents, "doc_id", "next_id")
    lengths = documents.select("doc_id", F.floor(F.length("text") / 3).cast("int").alias("cut"))
    wanted = lengths.join(following, "doc_id").withColumnsRenamed({"doc_id": "before_id", "next_id": "doc_id"})
    openings = documents.join(wanted, "doc_id").select(
        F.col("before_id").alias("doc_id"), F.col("doc_id").alias("next_id"), "cut", F.expr("substring(text, 1, cut)").alias("opening")
    )
    edited = F.concat(F.expr("substring(text, 1, length(text) - cut)"), F.col("opening"))
    texts = documents.join(openings, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited"))
    prints = texts.select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
    )
    # A document's fingerprint also goes to the document before it, which meets it under its own id.
    result = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint")
    own = F.struct(F.col("next_id").alias("key"), *result, F.lit(None).cast("string").alias("next_fingerprint"))
    sent = F.struct(
        F.col("doc_id").alias("key"),
        *(F.lit(None).cast(prints.schema[name].dataType).alias(name) for name in result),
        F.col("fingerprint").alias("next_fingerprint"),
    )
    met = prints.select(F.inline(F.array(own, sent))).groupBy("key").agg(*(F.max(name).alias(name) for name in (*result, "next_fingerprint")))
    return met.select(
        *result,
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the group of similar documents it belongs to."""
    return similar_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training texts, without the snapshots of longer ones."""
    return format_conversations(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, find each again through the capture index and read it back."""
    pages = _table(spark, folder, "pages")
    archive = new_folder(spark, "archive")
    captures = write_archives(pages, f"{archive}/records")
    index = CaptureIndex(f"{archive}/index")
    index.build(captures)
    records = read_records(index.find(pages.select("page_id", url_key(F.col("url")).alias("url_key"))))
    read = stored(records.select("page_id", F.octet_length("payload").cast("long").alias("bytes"), "payload_digest", "record_type", "refers_to"), "records")
    # A revisit record carries no payload; its size is that of the response it refers to.
    sizes = read.where("refers_to is null").select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("referred_bytes"))
    return read.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("referred_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding in up to eight whitened components, one row each.

    Embeddings that are NULL or hold NULL or non-finite entries are left out.  ``deviation`` is NULL
    where it exceeds a long, ``whitened`` where a component has no variance.
    """
    vectors = _table(spark, folder, "embeddings").where(is_usable(F.col("embedding")))
    vectors = vectors.select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    model = fit_whitening(vectors.select("vector"))
    if model is None:
        kinds = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], kinds)
    explained = F.array(*(F.lit(float(v / model.total_variance) if model.total_variance else None) for v in model.variances))
    projected = vectors.select("vec_id", model.deviation(F.col("vector")).try_cast("bigint").alias("deviation"), model.whitened(F.col("vector")).alias("components"))
    return projected.select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error(vectors.select("vector"))).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source diverges from every other of its language, and the terms that are typical of it."""
    shares = TermShares(_table(spark, folder, "documents"))
    pairs = shares.divergences().withColumn("part", F.lit("pair"))
    terms = shares.typical_terms(TYPICAL_TERMS).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
