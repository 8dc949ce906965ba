"""SimHash near-duplicates found through segment bit counts.

A document's fingerprint is the bitwise majority over the XXH64 hashes of its
word shingles.  Two fingerprints are linked when few of their 64 bits differ;
documents connected by links form one group.

Comparing bits directly needs all pairs.  Instead each fingerprint is embedded
as the bit counts of its 16 four-bit segments.  Flipping one bit moves one
count by one, so the Manhattan distance between two embeddings never exceeds
the number of differing bits: pairs farther apart than the limit need no look.
The embeddings are integer grid points, and two points within distance ``k``
share a grid point within ``ceil(k / 2)`` of both.  An equality join on those
shared points therefore finds every candidate, and the bits are compared
inside the join, so only true links leave it.

Grid points alone become crowded as documents grow in number.  Of ``k + 1``
blocks of bits, ``k`` differing bits leave one as it is, so the join also asks
for an equal block and takes the bit counts of the segments outside it.

Equal fingerprints (exact copies, boilerplate, empty texts) are collapsed
before the join; a fingerprint carried by a third of all documents is one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.identity import connected_components
from bidlens.workspace import materialize, spread

HASH_SEED = 42
SEGMENT_BITS = 4
SEGMENTS = 64 // SEGMENT_BITS
# Hashes voted on at a time: bounds memory for very long texts.
VOTE_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 for null or wordless texts.

    Words are runs of non-blank characters with A-Z lower-cased.  A bit is 1
    when it is set in more than half of the shingle hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    for start in range(0, count, VOTE_BLOCK):
        size = min(VOTE_BLOCK, count - start)
        bits = np.unpackbits(np.fromiter(hashes, np.uint64, size).view(np.uint8)).reshape(size, 64)
        for i in range(0, size, 255):  # 255 rows cannot overflow a byte
            votes += bits[i : i + 255].sum(0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > count).view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def segment_blocks(max_bits: int) -> list[range]:
    """The segments cut into ``max_bits + 1`` blocks of nearly equal size."""
    cuts = [SEGMENTS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [range(start, end) for start, end in zip(cuts, cuts[1:])]


def grid_offsets(max_bits: int) -> tuple[int, list[int]]:
    """Number base of a grid point's digits, and the steps to all points within ``ceil(max_bits / 2)``.

    A point has a digit for each segment outside the smallest block.
    """
    reach = (max_bits + 1) // 2
    base = SEGMENT_BITS + 1 + 2 * reach
    if base**SEGMENTS >= 1 << 62:
        raise ValueError(f"max_bits={max_bits} is too large for 64-bit grid points")
    digits = SEGMENTS - min(map(len, segment_blocks(max_bits)))
    offsets = {0}
    for _ in range(reach):
        offsets |= {o + sign * base**i for o in offsets for i in range(digits) for sign in (1, -1)}
    return base, sorted(offsets)


def grid_places(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, block, point)``: where each fingerprint meets those within ``max_bits`` bits.

    ``block`` holds the bits of one block; ``point`` is a grid point near the bit
    counts of the other segments, with the block's number as its highest digit.
    """
    base, offsets = grid_offsets(max_bits)
    value = F.col("fingerprint")
    mask = (1 << SEGMENT_BITS) - 1
    counts = [
        F.bit_count(F.shiftrightunsigned(value, i * SEGMENT_BITS).bitwiseAND(F.lit(mask))).cast("long")
        for i in range(SEGMENTS)
    ]
    places = []
    for number, held in enumerate(segment_blocks(max_bits)):
        point = F.lit(number * base ** (SEGMENTS - 1)).cast("long")
        for digit, i in enumerate(i for i in range(SEGMENTS) if i not in held):
            point = point + counts[i] * F.lit(base**digit)
        bits = F.shiftrightunsigned(value, held.start * SEGMENT_BITS)
        if len(held) < SEGMENTS:
            bits = bits.bitwiseAND(F.lit((1 << len(held) * SEGMENT_BITS) - 1))
        places.append(F.struct(bits.alias("block"), point.alias("point")))
    met = prints.select("fingerprint", F.inline(F.array(*places)))
    steps = F.explode(F.lit(offsets).cast("array<long>")).alias("step")
    return met.select("*", steps).select("fingerprint", "block", (F.col("point") + F.col("step")).alias("point"))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)``: pairs of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits."""
    places = grid_places(prints, max_bits)
    # Each fingerprint has dozens of places, which Spark's size estimate misses: it would broadcast them all.
    left, right = places.alias("l"), places.alias("r").hint("merge")
    same_place = (F.col("l.block") == F.col("r.block")) & (F.col("l.point") == F.col("r.point"))
    close = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_bits
    return (
        left.join(right, same_place & (F.col("l.fingerprint") < F.col("r.fingerprint")) & close)
        .select(F.col("l.fingerprint").alias("src"), F.col("r.fingerprint").alias("dst"))
        .distinct()
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``fingerprint`` is a long; ``component_id`` is the smallest ``doc_id``
    reachable over links, the document's own included.  Null and empty texts
    have fingerprint 0 and link like any other.  Repeated rows are kept and
    share a group; a row with a null id takes part and gets the group of its
    fingerprint.  Other columns of ``docs`` are ignored.
    """
    marked = materialize(
        spark,
        spread(docs.select("doc_id", "text")).select(
            "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    prints = materialize(
        spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct"
    )
    links = materialize(spark, fingerprint_links(prints, max_bits), "simhash-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("user_key"))
    groups = connected_components(spark, linked, links).select(F.col("user_key").alias("fingerprint"), "component")
    member = prints.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    member = materialize(spark, member, "simhash-groups")
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = materialize(spark, member.join(least, "component").select("fingerprint", "component_id"), "simhash-labels")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint_col: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint_col), 16, "0"))
