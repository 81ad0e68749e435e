"""From raw documents to training tokens, in stages that can be run and resumed one by one.

Each stage takes (spark, documents, folder), where ``folder`` holds the tables it may need beside the
documents, and returns the documents it keeps.  Between stages the documents are written out, so a
lost executor repeats at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.bpe import Tokenizer
from slicewise.llm.decontamination import find_leaks
from slicewise.llm.personal_data import find_personal_data, redact
from slicewise.llm.quality import THRESHOLD, fit, statistics
from slicewise.llm.queries import VOCABULARY, held_out
from slicewise.llm.similarity_join import similar_groups
from slicewise.llm.workspace import ship_package, stored

#: Labelled documents used to fit the quality model, at most; their ids fit in every executor's memory.
FIT_EXAMPLES = 200_000


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the folder's labels, scores at the threshold or above."""
    ship_package(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").where(~held_out(F.col("doc_id")))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_EXAMPLES).select("doc_id", F.col("quality").alias("label"))
    examples = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    model = fit(examples.select("label", statistics(F.col("text")).alias("statistics")), allow_missing=True)
    measured = documents.select(F.struct("*").alias("document"), statistics(F.col("text")).alias("statistics"))
    return measured.where(model.score(F.col("statistics")) >= THRESHOLD).select("document.*")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of documents that are similar, directly or through others, the one with the smallest id."""
    ship_package(spark)
    groups = similar_groups(documents)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    ship_package(spark)
    leaks = stored(find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def redact_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    ship_package(spark)
    found = documents.withColumn("text", redact(F.col("text"), find_personal_data(F.col("text"))))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def encode_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the number of bytes they decode to."""
    ship_package(spark)
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = documents.select("doc_id", "lang", "source", tokenizer.encode_and_decode(F.col("text")).alias("encoded"))
    ids, decoded = F.col("encoded.ids"), F.col("encoded.bytes")
    return encoded.select("doc_id", "lang", "source", ids, F.size(ids).alias("n_tokens"), F.octet_length(decoded).alias("n_bytes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the encoded documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-").lower())
    return documents
