"""Document keys, bounded samples of labelled documents, and the rows kept back to judge a model."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents per class that a model is fitted on.
SAMPLE_PER_CLASS = 2000
# Longer texts train nothing; they are scored whole like any other.
SAMPLE_TEXT_CHARS = 50_000


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """True for the one id in ``parts`` whose CRC-32 is divisible by ``parts``; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def document_key() -> Column:
    """Tells texts apart even where ``doc_id`` is null or repeated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("content"))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """Distinct ``(doc_id, label)`` to learn from: neither held out nor null, and only the labels 0 and 1."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1)).distinct()
    return known.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_class: int = SAMPLE_PER_CLASS,
    text_chars: int = SAMPLE_TEXT_CHARS,
) -> pd.DataFrame:
    """``(text, label)`` of at most ``per_class`` training documents of each class, on the driver.

    Held-out rows, null labels and labels other than 0 and 1 are left out.  A
    document with several labels counts once for each.  Of several texts with
    one id only the least counts, so copies of a document never add up.
    """
    known = training_labels(labels, label)
    order = F.xxhash64("doc_id")
    picked = [
        # A quarter more than asked for, as some ids have no usable text.
        known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class + per_class // 4)
        for value in (0, 1)
    ]
    texts = docs.select("doc_id", "text").where((F.length("text") > 0) & (F.length("text") <= text_chars))
    rows = texts.join(picked[0].unionByName(picked[1]), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    found = rows.select(order.alias("place"), "text", "label").toPandas().sort_values(["place", "text"], kind="stable")
    return found.groupby("label", sort=True).head(per_class)[["text", "label"]].reset_index(drop=True)
