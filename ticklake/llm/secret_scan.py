"""Credentials in texts: known shapes, and strings too random to be prose."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MASK = "[secret]"


@dataclass(frozen=True)
class Shape:
    """A kind of secret; where ``group`` of the pattern holds the secret itself, a shorter one than ``least`` is none."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


SHAPES = (Shape("assign", ASSIGNED, 2, 6), Shape("access", "AKIA[A-Z0-9]{16,}"), Shape("hex", "[0-9a-f]{24,}"))


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet and the entropy, in bits a character, from which a window of them looks random."""

    pattern: str
    bits: float


#: The first class that fits a candidate counts; a candidate that fits none is left alone.  Identifiers also mix letters
#: with digits or cases, so where one of the three groups is missing, a candidate must alternate as identifiers rarely do.
CLASSES = (
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7),
    CharacterClass(r"^(?=.*[a-z][0-9]+[a-z])[a-z0-9+/_=-]+$", 3.5),
    CharacterClass(r"^(?=.*[A-Z][0-9]+[A-Z])[A-Z0-9+/_=-]+$", 3.4),
    CharacterClass(r"^(?=.*[a-z])(?=.*[A-Za-z]{20})(?=(?:.*?[A-Z][a-z]?[A-Z]){2})[A-Za-z+/_=-]+$", 3.6),
)
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Random-looking strings that are no secrets: UUIDs, placeholders, counting sequences and lower-case paths.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)0123456789|abcdefghij",
    r"^/?(?:[a-z0-9_-]++/)++[a-z0-9_-]*$",
)


def _exclusive_totals(lengths: Column) -> Column:
    """For each element the sum of those before it, in blocks so that long arrays aren't copied at every step."""
    block = 256
    starts = F.when(F.size(lengths) > 0, F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))).otherwise(F.array().cast("array<int>"))

    def within(total: Column, part: Column) -> Column:
        return F.aggregate(part, F.array(total), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def step(acc: Column, at: Column) -> Column:
        sums = within(acc.total, F.slice(lengths, at * block + 1, block))
        bound = F.transform(F.array(sums), lambda s: F.struct(F.element_at(s, -1).alias("total"), F.slice(s, F.lit(1), F.size(s) - 1).alias("part")))
        return F.transform(bound, lambda b: F.struct(b.total.alias("total"), F.concat(acc.done, F.array(b.part)).alias("done")))[0]

    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<long>>").alias("done"))
    return F.flatten(F.aggregate(starts, start, step, lambda acc: acc.done))


def _located(text: Column, pattern: str) -> Column:
    """All leftmost matches that don't overlap: array of ``start``, ``end`` (code points, end exclusive) and ``found``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    # a match starts after all gaps and matches before it and its own gap
    lengths = F.zip_with(found, gaps, lambda m, g: (F.coalesce(F.length(m), F.lit(0)) + F.length(g)).cast("long"))
    spans = F.transform(
        F.arrays_zip(found.alias("found"), gaps.alias("gap"), _exclusive_totals(lengths).alias("before")),
        lambda x: F.struct(
            (x.before + F.length(x.gap)).alias("start"), (x.before + F.length(x.gap) + F.length(x.found)).alias("end"), x.found.alias("found")
        ),
    )
    matched = F.filter(spans, lambda x: x.found.isNotNull())
    return F.when(text.rlike(pattern), matched).otherwise(F.array().cast("array<struct<start: long, end: long, found: string>>"))


def _is_secret(shape: Shape, match: Column) -> Column:
    return F.length(F.regexp_extract(match, shape.pattern, shape.group)) >= shape.least if shape.group else F.lit(True)


def _weight(count: Column) -> Column:
    """``c * log2(c)``, 0 for none; entropy is ``log2(n) - sum(weights) / n``."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _overlapping_parts(value: Column, window: int = WINDOW) -> Column:
    """Parts of a string that hold every window between them, which keeps the cost of long strings linear."""
    step = 256
    return F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{step + window - 1}}})).{{1,{step}}}"), F.lit(1))


def highest_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any ``window`` consecutive characters, in bits a character.

    The window slides by one character at a time, and only the counts of the
    character that leaves and of the one that enters change the sum.
    """
    count = lambda s, c: F.length(s) - F.length(F.replace(s, c, F.lit("")))

    def entering(total: Column, held: Column, c: Column) -> Column:
        return total + _weight(count(held, c) + 1) - _weight(count(held, c))

    def of_part(part: Column) -> Column:
        first = F.aggregate(
            F.sequence(F.lit(1), F.lit(window)),
            F.lit(0.0),
            lambda total, i: entering(total, F.substring(part, F.lit(1), i - 1), F.substring(part, i, F.lit(1))),
        )

        def slide(acc: Column, i: Column) -> Column:
            held, leaving = F.substring(part, i + 1, F.lit(window - 1)), F.substring(part, i, F.lit(1))
            left = acc.total - _weight(count(held, leaving) + 1) + _weight(count(held, leaving))
            total = entering(left, held, F.substring(part, i + window, F.lit(1)))
            return F.struct(total.alias("total"), F.least(acc.low, total).alias("low"))

        moves = F.length(part) - window
        slid = F.aggregate(
            F.when(moves > 0, F.sequence(F.lit(1), moves)).otherwise(F.array().cast("array<int>")),
            F.struct(first.alias("total"), first.alias("low")),
            slide,
            lambda acc: acc.low,
        )
        return F.when(moves >= 0, F.log2(F.lit(float(window))) - slid / window)

    return of_part(value)


def _looks_random(value: Column) -> Column:
    """Whether some window of a candidate reaches its class's entropy and no allow-list entry fits it."""
    bits = F.lit(None).cast("double")
    for cls in reversed(CLASSES):
        bits = F.when(value.rlike(cls.pattern), F.lit(cls.bits)).otherwise(bits)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= value.rlike(pattern)
    return F.when(bits.isNull() | allowed, False).otherwise(F.exists(_overlapping_parts(value), lambda part: highest_window_entropy(part) >= bits))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: array of ``start``, ``rank``, ``kind`` and ``end``, in this order.

    Positions count code points, ends are exclusive.  Each shape of
    ``SHAPES`` is matched by itself, leftmost first and without overlaps
    within the shape; matches whose secret is too short are dropped.  Kind
    ``entropy`` adds random-looking strings that overlap none of these.  Null
    and empty texts have no spans; repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    located = docs.select(
        "doc_id", *[_located(text, s.pattern).alias(s.kind) for s in SHAPES], _located(text, CANDIDATE).alias("candidates")
    )
    def placed(kind: str, rank: int) -> Callable[[Column], Column]:
        return lambda m: F.struct(m.start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m.end.alias("end"))

    def secrets_of(shape: Shape) -> Column:
        return F.filter(shape.kind, lambda m: _is_secret(shape, m.found))

    of_shapes = [F.transform(secrets_of(shape), placed(shape.kind, i)) for i, shape in enumerate(SHAPES)]
    known = located.select("doc_id", F.concat(*of_shapes).alias("known"), "candidates")
    apart = lambda m: ~F.exists("known", lambda k: (k.start < m.end) & (m.start < k.end))
    added = F.transform(F.filter("candidates", lambda m: apart(m) & _looks_random(m.found)), placed("entropy", len(SHAPES)))
    return known.select("doc_id", F.array_sort(F.concat("known", added)).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]`` and ``n_chars``, if present, counted anew.

    Texts without a secret stay as they are, and so do all other columns and
    null texts.  An assignment keeps its name and loses its value.
    """
    masked = docs
    for shape in (*SHAPES, None):
        pattern = shape.pattern if shape else CANDIDATE
        masks = lambda m: F.when(_is_secret(shape, m) if shape else _looks_random(m), _hidden(shape, m)).otherwise(m)
        found, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
        pieces = F.zip_with(gaps, found, lambda gap, m: F.concat(gap, F.when(m.isNull(), "").otherwise(masks(m))))
        masked = masked.withColumn("text", F.when(F.col("text").rlike(pattern), F.array_join(pieces, "")).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def _hidden(shape: Shape | None, match: Column) -> Column:
    """A match with its secret masked."""
    if shape is None or not shape.group:
        return F.lit(MASK)
    secret = F.regexp_extract(match, shape.pattern, shape.group)
    return F.concat(F.substring(match, F.lit(1), F.length(match) - F.length(secret)), F.lit(MASK))
