"""Cleans a document corpus and mixes it: toxicity, near-duplicates, benchmark passages, secrets, mixture.

Each stage takes the documents that the one before it kept, stored as Parquet,
and returns the documents it keeps.  The last adds what the mixture says about
each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import queries
from bidlens.llm.decontamination import contamination
from bidlens.llm.samples import document_key
from bidlens.llm.secrets import find_secrets, redacted
from bidlens.llm.simhash import near_duplicates
from bidlens.llm.toxicity import toxicity
from bidlens.workspace import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose :func:`document_key` is a ``key`` of ``rejected``."""
    keyed = docs.select(*COLUMNS, document_key().alias("key"))
    return keyed.join(rejected.select("key"), "key", "left_anti").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted on the folder's ``labels``."""
    scored = toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), keep=COLUMNS[1:])
    return scored.where(F.col("score") < queries.TOXIC_SCORE).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; one without an id only if none has any.

    Of rows that repeat both id and text, one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), document_key().alias("key"))
    groups = near_duplicates(spark, docs.select(place.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    counted = groups.groupBy("doc_id", "component_id").count()
    # Most documents are kept as they are: only the others are listed.
    listed = counted.where((F.col("component_id") != F.col("doc_id")) | (F.col("count") > 1)).select(
        "doc_id.key", (F.col("component_id") == F.col("doc_id")).alias("first")
    )
    listed = materialize(spark, listed, "duplicates")
    repeated = docs.select(*COLUMNS, document_key().alias("key")).join(listed.where("first"), "key", "left_semi")
    once = repeated.groupBy("key").agg(F.min(F.struct(*COLUMNS)).alias("row")).select("row.*")
    return _without(docs, listed).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    found = contamination(spark, keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    rejected = found.where(queries.contaminated()).select(F.col("doc_id").alias("key"))
    return _without(docs, materialize(spark, rejected, "contaminated-ids"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind in brackets and ``n_chars`` to match."""
    found = find_secrets(spark, docs, keep=("lang", "source"))
    clean = redacted(F.col("text"), F.col("spans"))
    return found.select("doc_id", clean.alias("text"), "lang", "source").select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: a row for each document and epoch."""
    return queries.mixture(spark, docs.select(*COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark-passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, each result written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
