"""Corpus jobs over a data folder with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each job reads whole tables and returns one DataFrame; the operators hold the
parameters and what they do with odd rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.decontamination import contamination
from bidlens.llm.html import extract_main_text
from bidlens.llm.mixing import mix_sources
from bidlens.llm.neighbours import nearest_neighbours
from bidlens.llm.quality import THRESHOLD, quality_scores
from bidlens.llm.resampling import resample
from bidlens.llm.samples import held_out
from bidlens.llm.secrets import BASE_RULES, find_secrets, written_spans
from bidlens.llm.simhash import hex_digits, near_duplicates
from bidlens.llm.tokens import count_tokens
from bidlens.llm.toxicity import toxicity
from bidlens.llm.urls import UrlRule, judge_urls
from bidlens.llm.warc import archive_round_trip, record_summary
from bidlens.llm.whitening import whiten

# Target weights among siblings: text form, then language, then source (equal).
MIXTURE = {
    ("note",): 1.0, ("article",): 6.0, ("book",): 3.0,
    **{(form, lang): weight for form in ("note", "article", "book")
       for lang, weight in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 2.0))},
}
MIXTURE_SHARE = 0.6
MIXTURE_EPOCHS = 2
CONTAMINATED_PART = 20
TOXIC_SCORE = 0.5
URL_RULES = (
    UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"), UrlRule("block", "net/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_form() -> Column:
    """Domain of a document by its length: note, article or book."""
    size = F.length(F.coalesce("text", F.lit("")))
    return F.when(size < 500, "note").when(size < 10_000, "article").otherwise("book")


def mixture(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The target mixture of ``docs``: all their columns, an epoch number, the path and the token estimate."""
    levels = [text_form(), F.col("lang"), F.col("source")]
    return mix_sources(spark, docs, levels, MIXTURE, MIXTURE_SHARE, MIXTURE_EPOCHS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training mixture takes, and in which epoch."""
    mixed = mixture(spark, _table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", F.col("mix_path")[0].alias("domain"), F.col("mix_path")[1].alias("lang"),
        F.col("mix_path")[2].alias("source"), F.col("mix_epoch").alias("epoch"), F.col("mix_tokens").alias("n_tokens"),
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled pairs."""
    scored = quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending spans."""
    scored = toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = find_secrets(spark, _table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return found.select(
        "doc_id", *counts, F.sha2(written_spans(base), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"),
    )


def contaminated() -> Column:
    """Some words are hit, and at least one in :data:`CONTAMINATED_PART`."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_PART >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document; ``near_items`` also names those with words inserted or reordered."""
    found = contamination(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark, _table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and token count of every document."""
    return count_tokens(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return nearest_neighbours(spark, _table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back, and list the records."""
    return record_summary(archive_round_trip(spark, _table(spark, data_dir, "pages")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 leading components, whitened; a deviation beyond 64 bits is null."""
    whitened = whiten(spark, _table(spark, data_dir, "embeddings"), components=16)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth drawn by it."""
    return resample(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's url, and the rule that says so."""
    return judge_urls(spark, _table(spark, data_dir, "pages"), URL_RULES)
