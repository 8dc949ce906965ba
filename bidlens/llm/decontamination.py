"""Benchmark passages in training documents, found through a positional inverted index.

The index stores, for every word that occurs in a benchmark, each document and
position it has in the training texts.  Every distinct window of the passages is
looked up from its rarest words: their position lists, shifted by the words'
places in the passage, must meet on one alignment.  Only there is the text
compared word by word.  Passages with words inserted or reordered are looked up alike:
their rarest words must stand near each other, then the text around them must
hold the rest.  The work grows with the text, also where it repeats itself.

Everything runs as built-in expressions.  Frequent words are stored but never
joined unless a passage has nothing rarer.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm.samples import document_key
from bidlens.workspace import materialize, spread

# Words are runs of digits, ASCII letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
# Neighbouring windows that are aligned with a document together.
PASSAGE_WINDOWS = 64
# Rarest words of a window whose positions must agree before its text is compared.
ANCHORS = 2
# The same for a whole passage in any order, where fewer places are excluded by each word.
NEAR_ANCHORS = 4
# A passage in any order may stretch over so many times its own words.
NEAR_SPREAD = 2


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; the character-by-character form is used only where something would change."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def word_array(text: Column) -> Column:
    """Words of a text in order, A-Z lower-cased; empty for null."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(doc, word, pos)`` for each occurrence of a word of ``vocabulary``, and an end mark for each document.

    The end mark has a null word; its position is the document's word count.
    """
    pieces = F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS)
    # A text that starts or ends between words has an empty first or last piece.
    lead = F.when(F.element_at("pieces", 1) == "", 1).otherwise(0)
    trail = F.when(F.element_at("pieces", -1) == "", 1).otherwise(0)
    cut = docs.select(document_key().alias("doc"), pieces.alias("pieces"))
    counted = cut.select("doc", "pieces", lead.alias("lead"),
                         F.greatest(F.size("pieces") - lead - trail, F.lit(0)).alias("n_words"))
    words = counted.select("doc", "lead", F.posexplode("pieces").alias("at", "piece"))
    found = words.select("doc", lower_ascii(F.col("piece")).alias("word"), (F.col("at") - F.col("lead")).alias("pos"))
    ends = counted.select("doc", F.lit(None).cast("string").alias("word"), F.col("n_words").alias("pos"))
    return found.join(vocabulary, "word").select("doc", "word", "pos").unionByName(ends)


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``(item, first, window_words)``: each run of ``window_words`` words of each item; shorter items are one run."""
    length = F.least(F.size("words"), F.lit(window_words))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.slice("words", at, length))
    return items.where(F.size("words") > 0).select("item", F.posexplode(runs).alias("first", "window_words"))


def distinct_windows(windows: DataFrame) -> DataFrame:
    """``(window, window_words, passage, offset)``: each distinct window once, at one of the places where it stands.

    ``passage`` names up to :data:`PASSAGE_WINDOWS` neighbouring windows of an item; ``offset`` counts from its first word.
    """
    place = windows.groupBy("window_words").agg(F.min(F.struct("item", "first")).alias("place"))
    part = F.floor(F.col("place.first") / PASSAGE_WINDOWS)
    return place.select(
        F.monotonically_increasing_id().alias("window"), "window_words",
        F.xxhash64("place.item", part).alias("passage"), (F.col("place.first") % PASSAGE_WINDOWS).alias("offset"),
    )


def passage_anchors(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """``(passage, at, word, needed)``: the rarest words of each window, placed in its passage.

    ``counts`` says how often each ``word`` occurs in the index.  Windows with a
    word that never occurs are left out.  ``needed`` is the number of anchors that must agree.
    """
    placed = windows.select(
        "window", "passage", "offset", F.size("window_words").alias("size"), F.posexplode("window_words").alias("at", "word")
    )
    window = Window.partitionBy("window")
    present = F.count(F.lit(1)).over(window)
    rarest = placed.join(counts, "word").withColumn("present", present).where(F.col("present") == F.col("size"))
    rarest = rarest.withColumn("rank", F.row_number().over(window.orderBy("count", "at"))).where(F.col("rank") <= ANCHORS)
    return rarest.select(
        "passage", (F.col("offset") + F.col("at")).alias("at"), "word", F.least("size", F.lit(ANCHORS)).alias("needed")
    ).distinct()


def phrase_matches(spark: SparkSession, docs: DataFrame, index: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc, window, start, length)``: every place where one of ``windows`` stands in a document word by word."""
    counts = index.where(F.col("word").isNotNull()).groupBy("word").count()
    anchors = materialize(spark, passage_anchors(windows, counts), "anchors")
    aligned = (
        index.join(anchors, "word")
        .groupBy("doc", "passage", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.count_distinct("at").alias("met"), F.max("needed").alias("needed"))
        .where(F.col("met") >= F.col("needed"))
    )
    # A document has at most a few alignments per word, so this list is bounded by its text.
    places = aligned.groupBy(F.col("doc").alias("known")).agg(F.collect_list(F.struct("passage", "shift")).alias("places"))
    places = materialize(spark, places, "alignments")
    longest = PASSAGE_WINDOWS + windows.agg(F.coalesce(F.max(F.size("window_words")), F.lit(0))).first()[0]
    texts = docs.select(document_key().alias("doc"), "text").join(places, F.col("doc") == F.col("known"))
    pieces = texts.select("doc", "places", word_array(F.col("text")).alias("words")).select(
        "doc",
        F.explode(F.transform("places", lambda p: F.struct(
            p["passage"].alias("passage"), p["shift"].alias("shift"),
            F.slice("words", F.greatest(p["shift"], F.lit(0)) + 1, longest).alias("there"),
        ))).alias("place"),
    ).select("doc", "place.*")
    asked = windows.groupBy("passage").agg(F.collect_list(F.struct("window", "offset", "window_words")).alias("asked"))
    skipped = F.greatest(-F.col("shift"), F.lit(0))  # words of the passage before the document's first
    same = F.filter("asked", lambda w: (w["offset"] >= skipped) & (
        F.slice("there", F.greatest(w["offset"] - skipped, F.lit(0)) + 1, F.size(w["window_words"])) == w["window_words"]))
    found = pieces.join(asked, "passage").select("doc", "shift", F.explode(F.transform(same, lambda w: F.struct(
        w["window"].alias("window"), w["offset"].alias("offset"), F.size(w["window_words"]).alias("length")))).alias("w"))
    return found.select("doc", "w.window", (F.col("shift") + F.col("w.offset")).alias("start"), "w.length")


def near_anchors(items: DataFrame, counts: DataFrame, reach: Column) -> DataFrame:
    """``(item, reach, word, mark, all_marks)``: the rarest distinct words of each item, each with a bit of its own.

    Items with a word that never occurs are left out.  ``reach`` is computed from ``words``.
    """
    asked = items.select("item", reach.cast("int").alias("reach"), F.array_distinct("words").alias("words"))
    placed = asked.select("item", "reach", F.size("words").alias("size"), F.explode("words").alias("word"))
    window = Window.partitionBy("item")
    placed = placed.join(counts, "word").withColumn("present", F.count(F.lit(1)).over(window))
    rank = F.row_number().over(window.orderBy("count", "word"))
    rarest = placed.where(F.col("present") == F.col("size")).withColumn("rank", rank).where(F.col("rank") <= NEAR_ANCHORS)
    return rarest.select(
        "item", "reach", "word", F.pow(F.lit(2), F.col("rank") - 1).cast("int").alias("mark"),
        (F.pow(F.lit(2), F.least("size", F.lit(NEAR_ANCHORS))) - 1).cast("int").alias("all_marks"),
    )


def proximity_matches(
    spark: SparkSession, docs: DataFrame, index: DataFrame, items: DataFrame, reach: Column
) -> DataFrame:
    """``(doc, item, start, end)``: stretches of at most ``reach`` words that hold all distinct words of an item.

    ``start`` is the first word's position, ``end`` the last one's; order does
    not matter.  ``reach`` may depend on the item's ``words``.
    """
    counts = index.where(F.col("word").isNotNull()).groupBy("word").count()
    anchors = materialize(spark, near_anchors(items, counts, reach), "near-anchors")
    # Every stretch lies in two neighbouring parts of ``reach`` words, and starts in the first.
    part = F.floor(F.col("pos") / F.col("reach")).cast("int")
    near = (
        index.join(anchors, "word")
        .select("doc", "item", "reach", "mark", "all_marks", F.explode(F.array(part, part - 1)).alias("part"))
        .where(F.col("part") >= 0)
        .groupBy("doc", "item", "reach", "all_marks", "part").agg(F.bit_or("mark").alias("met"))
        .where(F.col("met") == F.col("all_marks"))
    )
    places = near.groupBy(F.col("doc").alias("known")).agg(F.collect_list(F.struct("item", "reach", "part")).alias("places"))
    places = materialize(spark, places, "near-places")
    texts = docs.select(document_key().alias("doc"), "text").join(places, F.col("doc") == F.col("known"))
    around = texts.select("doc", "places", word_array(F.col("text")).alias("text_words")).select(
        "doc",
        F.explode(F.transform("places", lambda p: F.struct(
            p["item"].alias("item"), p["reach"].alias("reach"), (p["part"] * p["reach"]).alias("first"),
            F.slice("text_words", p["part"] * p["reach"] + 1, p["reach"] * 2).alias("there"),
        ))).alias("place"),
    ).select("doc", "place.*")
    asked = items.select("item", F.array_distinct("words").alias("asked"))
    held = around.join(asked, "item").where(F.size(F.array_intersect("asked", "there")) == F.size("asked"))
    words = held.select("doc", "item", "first", "reach", F.size("asked").alias("needed"), F.posexplode("there").alias("at", "word"))
    asked = asked.select("item", F.explode("asked").alias("word"))
    return stretches(materialize(spark, words.join(asked, ["item", "word"]), "near-words"))


def stretches(words: DataFrame) -> DataFrame:
    """``(doc, item, start, end)`` of stretches of at most ``reach`` words that start within the first ``reach``.

    ``words`` holds the occurrences of an item's words in a piece of text, ``first`` being the piece's position and
    ``at`` the word's within it; a stretch must hold ``needed`` different ones.  A word is new to all stretches that
    start after its occurrence before, so running sums over the starts where words come in and drop out count them.
    """
    piece = ["doc", "item", "first", "reach", "needed"]
    before = F.lag("at").over(Window.partitionBy(*piece, "word").orderBy("at"))
    enters = F.greatest(F.coalesce(before + 1, F.lit(0)), F.col("at") - F.col("reach") + 1)
    step = lambda place, change, start: F.struct(place.alias("place"), F.lit(change).alias("change"), start.alias("start"))
    never = F.lit(None).cast("int")
    steps = words.distinct().withColumn("enters", enters).select(
        *piece, F.inline(F.array(step(F.col("enters"), 1, never), step(F.col("at") + 1, -1, never), step(F.col("at"), 0, F.col("at"))))
    )
    held = steps.withColumn("held", F.sum("change").over(Window.partitionBy(*piece).orderBy("place")))
    whole = held.where((F.col("held") == F.col("needed")) & (F.col("start") < F.col("reach")))
    # The last word of a stretch is the latest one that a walk over the text has met at the stretch's limit.
    walk = words.select(*piece, F.col("at").alias("place"), F.col("at").alias("last"), never.alias("start")).unionByName(
        whole.select(*piece, (F.col("start") + F.col("reach") - 1).alias("place"), never.alias("last"), "start")
    )
    ended = walk.withColumn("last", F.max("last").over(Window.partitionBy(*piece).orderBy("place")))
    return ended.where(F.col("start").isNotNull()).select(
        "doc", "item", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("last")).alias("end")
    )


def contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, near_items)`` for every row of ``docs`` (``doc_id``, ``text``).

    A document word is hit when it lies in an occurrence of any run of
    ``window_words`` consecutive words of a ``benchmark`` text (``item_id``,
    ``text``); a shorter text counts as one run.  ``items`` are the ids of the
    occurring items, as sorted strings.  ``near_items`` are those of the items
    whose words all stand, in any order, within :data:`NEAR_SPREAD` times as many
    words; they do not count as hits.  Null and wordless texts have no words
    and are never hit; items without words or id are ignored.  Repeated rows are
    kept and judged alike; other columns are ignored.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("words")
    ).distinct()
    # Equal ids may carry different texts: look up each text, then name the id.
    items = materialize(
        spark, items.select(F.struct("item_id", F.xxhash64("words").alias("content")).alias("item"), "words"), "items"
    )
    vocabulary = materialize(spark, items.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    index = materialize(spark, positional_index(spread(docs.select("doc_id", "text")), vocabulary), "positions")
    named = materialize(spark, item_windows(items, window_words), "item-windows")
    windows = materialize(spark, distinct_windows(named), "windows")
    hits = materialize(spark, phrase_matches(spark, docs, index, windows), "passages")
    positions = F.flatten(F.transform(F.collect_set(F.struct("start", "length")),
                                      lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    n_hit = hits.groupBy(F.col("doc").alias("hit_doc")).agg(F.size(F.array_distinct(positions)).alias("n_hit"))
    found = hits.select("doc", "window").distinct().join(windows, "window").join(
        named.select("item", "window_words").distinct(), "window_words"
    )
    found = found.groupBy(F.col("doc").alias("item_doc")).agg(F.array_sort(F.collect_set("item.item_id")).alias("items"))
    by_doc = n_hit.join(found, F.col("hit_doc") == F.col("item_doc")).select("hit_doc", "n_hit", "items")
    by_doc = materialize(spark, by_doc, "contaminated")
    near = proximity_matches(spark, docs, index, items, F.size("words") * NEAR_SPREAD)
    near = near.groupBy(F.col("doc").alias("near_doc")).agg(F.array_sort(F.collect_set("item.item_id")).alias("near_items"))
    near = materialize(spark, near, "near-items")
    ends = index.where(F.col("word").isNull())
    found = ends.join(by_doc, F.col("doc") == F.col("hit_doc"), "left").join(near, F.col("doc") == F.col("near_doc"), "left")
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("pos").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )
