"""Which page urls to allow and which to block.

Rules name hosts and paths whose verdict is known; the most exact rule that fits
decides.  The urls that rules judge also train gradient-boosted trees, which
judge all others by how a url is written: its length and depth, its share of
digits, the entropy of its characters, its parameters, and how often urls with
the same host suffix are blocked.

Everything runs as built-in expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.decontamination import lower_ascii
from bidlens.workspace import materialize, spread

# Distinct urls of each verdict that the trees are trained on, about.
TRAINING_URLS = 5000
TREES = 10
TREE_DEPTH = 4
# A suffix with few judged urls counts as average.
SUFFIX_PRIOR = 10
FEATURES = (
    "url_length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "suffix_urls", "suffix_blocked",
)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains and a path's start, as in ``example.com/en/``."""

    verdict: str
    site: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)", 1)
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def entropy(text: Column) -> Column:
    """Bits per character of a text, by how often each of its characters occurs; 0 if empty."""
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))
    closed = lambda state: state["sum"] + F.when(state["run"] > 0, state["run"] * F.log2(state["run"])).otherwise(0.0)

    def add(state: Column, char: Column) -> Column:
        same = state["last"] == char
        return F.struct(char.alias("last"), F.when(same, state["run"] + 1).otherwise(1.0).alias("run"),
                        F.when(same, state["sum"]).otherwise(closed(state)).alias("sum"))

    # Equal characters stand together once sorted.
    repeats = F.aggregate(F.array_sort(F.split(text, "")), start, add, closed)
    return F.when(F.length(text) > 0, F.log2(F.length(text)) - repeats / F.length(text)).otherwise(0.0)


def described(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the features that a url has by itself, and its host's ``suffix``."""
    text = F.coalesce("url", F.lit(""))
    count = lambda pieces: F.size(F.filter(pieces, lambda piece: piece != "")).cast("double")
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    return urls.select(
        "*",
        F.length(text).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        count(F.split("host", r"\.")).alias("host_labels"),
        count(F.split("path", "/")).alias("depth"),
        F.when(F.length(text) > 0, digits / F.length(text)).otherwise(0.0).alias("digit_ratio"),
        entropy(text).alias("entropy"),
        count(F.split(F.regexp_extract(text, r"^[^?#]*\?([^#]*)", 1), "[&;]")).alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def judged_by_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``urls`` with the longest fitting rule's ``site`` as ``rule`` and its verdict as ``stated``; null if none fits."""
    longest = sorted(rules, key=lambda rule: -len(rule.site))
    fitting = F.coalesce(F.lit(None).cast("struct<rule:string,stated:string>"), *(
        F.when(rule.fits(F.col("host"), F.col("path")),
               F.struct(F.lit(rule.site).alias("rule"), F.lit(rule.verdict).alias("stated")))
        for rule in longest
    ))
    return urls.withColumn("fitting", fitting).select("*", "fitting.rule", "fitting.stated").drop("fitting")


def _suffix_features(known: Column, blocked: Column, average: float) -> list[Column]:
    """How many judged urls share the suffix, and the share of them that is blocked, drawn to the average."""
    known, blocked = F.coalesce(known, F.lit(0)), F.coalesce(blocked, F.lit(0))
    return [F.log1p(known.cast("double")).alias("suffix_urls"),
            ((blocked + SUFFIX_PRIOR * average) / (known + SUFFIX_PRIOR)).alias("suffix_blocked")]


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: Sequence[UrlRule], training_urls: int = TRAINING_URLS
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``).

    ``rule`` is the site of the rule that decided, null where the trees did.  They are trained on about
    ``training_urls`` distinct urls of each verdict, chosen by hash; suffixes are counted over all judged urls.  If the
    rules judge urls in one way only, so are all others; if they judge none, all are allowed.

    A null url, or one without ``://``, has an empty host and path and is judged like any other.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = judged_by_rules(
        spread(pages.select("page_id", "url")).select("page_id", "url", host.alias("host"), path.alias("path")), rules
    )
    labelled = urls.where(F.col("stated").isNotNull()).select(
        "url", "host", "path", (F.col("stated") == "block").cast("int").alias("label")
    ).distinct()
    labelled = materialize(spark, labelled, "labelled-urls")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        only = F.lit("block" if 1 in sizes else "allow")
        return urls.select("page_id", "host", "path", "rule", F.coalesce("stated", only).alias("verdict"))

    average = sizes[1] / (sizes[0] + sizes[1])
    suffixes = labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        F.count(F.lit(1)).alias("known"), F.sum("label").alias("blocked")
    )
    suffixes = materialize(spark, suffixes, "suffixes")
    # The hash of a url, between 0 and 1, picks the same part of each class wherever the url is stored.
    picked = reduce(lambda a, b: a | b, (
        (F.col("label") == label) & (F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < (1 << 30) * training_urls / size)
        for label, size in sizes.items()
    ))
    # A training url's own verdict is left out of its suffix's share.
    examples = described(labelled.where(picked)).join(suffixes, "suffix").select(
        "*", *_suffix_features(F.col("known") - 1, F.col("blocked") - F.col("label"), average)
    )
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = materialize(spark, examples.select(*FEATURES, F.col("label").cast("double").alias("label")), "training-urls")
    learner = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=7)
    model = learner.fit(vector.transform(examples).select("features", "label"))

    every = described(urls).join(suffixes, "suffix", "left").select(
        "*", *_suffix_features(F.col("known"), F.col("blocked"), average)
    )
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(vector.transform(every)).select(
        "page_id", "host", "path", "rule", F.coalesce("stated", learned).alias("verdict")
    )
