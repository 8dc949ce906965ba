"""Secret scan with a trigram index.

A rule is a regular expression.  From its syntax follow the texts it can match,
and from those the trigrams that every match must contain: alternatives of sets,
such as (pas & ass & ...) or (tok & oke & ken).  Postings list the documents that
contain each needed trigram; intersecting them leaves the few documents a rule
can match at all, and only those are searched with the expression itself.  A
rule without mandatory trigrams is searched in every text.

Everything runs as built-in expressions.  Postings are grouped by document, so a
trigram that occurs everywhere makes no large group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.workspace import materialize, spread

GAP = "\0"
MOST_ALTERNATIVES = 512
SPAN = "struct<start:int,place:int,end:int,kind:string>"
RUNNING_PART = 256


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; a match stays if its group ``measured`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    measured: int = 0


# The first three find assignments, access keys and long hexadecimal strings of any maker.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        measured=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
EXTRA_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
)


def _literals(parsed: parser.SubPattern) -> set[str]:
    """Texts the expression can match, lower-cased, with :data:`GAP` for parts that vary."""
    whole = {""}
    for kind, value in parsed:
        if kind is syntax.LITERAL:
            part = {chr(value).lower()}
        elif kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is syntax.BRANCH:
            part = set().union(*map(_literals, value[1]))
        elif kind is syntax.SUBPATTERN:
            part = _literals(value[3])
        elif kind is syntax.MAX_REPEAT or kind is syntax.MIN_REPEAT:
            least, most, repeated = value
            once = _literals(repeated)
            part = once | {""} if (least, most) == (0, 1) else {o + GAP for o in once} if least else {GAP}
        else:
            part = {"" if kind is syntax.AT else GAP}
        whole = {a + b for a, b in product(whole, part)} if len(whole) * len(part) <= MOST_ALTERNATIVES else {GAP}
    return whole


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which every match contains one in full; empty if some match needs no trigram."""
    found = set()
    for text in _literals(parser.parse(pattern)):
        runs = text.split(GAP)
        found.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in found:
        return []
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)`` for each of ``trigrams`` and each document whose lower-cased text contains it."""
    lowered = docs.select("doc_id", F.lower("text").alias("low"))
    present = F.array(*(F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in trigrams))
    return lowered.select("doc_id", F.explode(F.array_compact(present)).alias("trigram")).select("trigram", "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """``(doc_id, kinds)``: the rules whose trigram query a document meets; None if no rule has one."""
    alternatives = [(rule.kind, needed) for rule in rules for needed in trigram_query(rule.pattern)]
    if not alternatives:
        return None
    asked_by: dict[str, list[int]] = {}
    for number, (_, needed) in enumerate(alternatives):
        for trigram in sorted(needed):
            asked_by.setdefault(trigram, []).append(number)
    postings = trigram_postings(docs, sorted(asked_by))
    numbers = F.create_map(
        *(x for t, asked in sorted(asked_by.items()) for x in (F.lit(t), F.array(*map(F.lit, asked))))
    )
    sizes, kinds = F.array(*(F.lit(len(n)) for _, n in alternatives)), F.array(*(F.lit(k) for k, _ in alternatives))
    return (
        postings.distinct()
        .select("doc_id", F.explode(F.element_at(numbers, F.col("trigram"))).alias("number"))
        .groupBy("doc_id", "number")
        .agg(F.count(F.lit(1)).alias("met"))
        .where(F.col("met") == F.element_at(sizes, F.col("number") + 1))
        .groupBy("doc_id")
        .agg(F.collect_set(F.element_at(kinds, F.col("number") + 1)).alias("kinds"))
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (whole numbers) what ``combine`` makes of 0 and all values before it.

    An array is copied with each element that is added, so parts of it are worked
    off one by one, which keeps the time for many values in proportion to them.
    """
    zero = F.lit(0).cast("bigint")

    def within(part: Column, start: Column) -> Column:
        state = F.struct(start.alias("upto"), F.array().cast("array<bigint>").alias("out"))
        add = lambda s, v: F.struct(combine(s["upto"], v).alias("upto"), F.concat(s["out"], F.array(s["upto"])).alias("out"))
        return F.aggregate(part, state, add, lambda s: s["out"])

    def over(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_values), F.lit(RUNNING_PART))
        parts = F.transform(starts, lambda at: F.slice(all_values, at, RUNNING_PART))
        return _once(parts, lambda parts: F.flatten(F.zip_with(
            parts, within(F.transform(parts, lambda part: F.aggregate(part, zero, combine)), zero), within
        )))

    return _once(values, lambda v: F.when(F.size(v) > 0, over(v)).otherwise(F.array().cast("array<bigint>")))


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """Matches of ``rule`` in ``text``: leftmost, not overlapping, as ``(start, place, end, kind)`` in code points.

    The lengths of the matches and of the text between them give their offsets.
    """
    pattern = F.lit(rule.pattern)
    lengths = lambda texts: F.transform(texts, lambda t: F.length(t).cast("bigint"))
    sizes = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    measured = lengths(F.regexp_extract_all(text, pattern, F.lit(rule.measured))) if rule.measured else sizes
    pieces = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), sizes.alias("size"), measured.alias("measured"))

    def placed(pieces: Column) -> Column:
        steps = F.transform(pieces, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0).cast("bigint")))
        return F.zip_with(pieces, running(steps, lambda a, b: a + b), lambda p, before: F.struct(
            (before + p["gap"]).cast("int").alias("start"), F.lit(place).alias("place"),
            (before + p["gap"] + p["size"]).cast("int").alias("end"), F.lit(rule.kind).alias("kind"), p["measured"].alias("measured"),
        ))

    long_enough = F.filter(_once(pieces, placed), lambda span: span["measured"] >= rule.least)
    return F.transform(long_enough, lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"])).cast(f"array<{SPAN}>")


def long_run(rule: Rule) -> str | None:
    """For a rule that is one repeated character class: an expression for runs that are long enough.

    A run is matched whole or not at all, so asking for its length first finds the same texts.
    """
    parsed = list(parser.parse(rule.pattern))
    alone = len(parsed) == 1 and parsed[0][0] is syntax.MAX_REPEAT and parsed[0][1][0] == 1
    return f"{rule.pattern[:-1]}{{{rule.least},}}" if alone and rule.pattern.endswith("]+") else None


def find_secrets(
    spark: SparkSession,
    docs: DataFrame,
    rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(doc_id, text, spans)`` and the columns ``keep`` for every row of ``docs``; null texts read as empty.

    ``spans`` are ``(start, place, end, kind)`` ordered by start, then by the
    rules' order (``place``); start and end are code points, the end exclusive.
    Repeated rows are kept; rows with a null id are searched with every rule;
    other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep)
    indexed = candidates(spread(texts.select("doc_id", "text")), rules)
    if indexed is None:
        asked = texts.withColumn("kinds", F.array().cast("array<string>"))
    else:
        # Written out, so that its size decides how the texts are joined.
        asked = texts.join(materialize(spark, indexed, "secret-candidates"), "doc_id", "left")
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for place, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            wanted = F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull()
        else:
            run = long_run(rule)
            wanted = F.col("text").rlike(run) if run else F.lit(True)
        found.append(F.when(wanted, rule_spans(F.col("text"), rule, place)).otherwise(none))
    return spread(asked).select("doc_id", "text", F.array_sort(F.concat(*found)).alias("spans"), *keep)


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by ``[kind]``; spans that overlap an earlier one are cut to what is left.

    The text is cut in its four-byte form, where a piece is found without reading what stands before it.
    """
    wide = F.encode(text, "UTF-32")
    # A byte order mark is dropped when read; without one, a piece that begins with that character would lose it.
    piece = lambda wide, start, end: F.decode(
        F.concat(F.lit(bytearray(b"\x00\x00\xfe\xff")), F.substring(wide, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4)), "UTF-32")

    def joined(wide: Column) -> Column:
        done = running(F.transform(spans, lambda s: s["end"].cast("bigint")), lambda a, b: F.greatest(a, b))
        parts = F.zip_with(spans, done, lambda span, upto: F.concat(
            piece(wide, upto.cast("int"), span["start"]),
            F.when(span["end"] > upto, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise(""),
        ))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), piece(wide, last, F.length(text)))

    return F.when(F.size(spans) > 0, _once(wide, joined)).otherwise(text)
