"""Finding secrets in texts by their form and by tests of randomness.

Three patterns find keys of known forms. Other long runs of letters and digits are judged by a
battery of tests against the alphabet of their likely encoding: chi-squared for equal use of all
symbols, the runs test, and serial correlation. Words and identifiers fail them. The
Benjamini-Hochberg procedure, within classes of length because short strings say less, bounds
the share of random strings among those that are set aside as text.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_lake.llm.storage import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + LOWER[:6].upper()),
    ("^[A-Z2-7]+$", LOWER.upper() + "234567"),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + LOWER.upper()),
    ("^[0-9A-Za-z]+$", DIGITS + LOWER.upper() + LOWER),
    ("", DIGITS + LOWER.upper() + LOWER + "+/"),
)
LENGTH_CLASSES = (32, 64)
FALSE_DISCOVERIES = 0.01
STEPS_PER_DECADE = 10
MAX_STEP = 300


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, place, kind, end, found), in code points.

    The texts between the matches give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    place = F.lit(KINDS.index(kind))
    empty = F.array().cast("array<struct<start: int, place: int, kind: string, end: int, found: string>>")

    def following(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        return F.array_append(
            done,
            F.struct(
                start.alias("start"),
                place.alias("place"),
                F.lit(kind).alias("kind"),
                (start + F.length(pair["found"])).alias("end"),
                pair["found"].alias("found"),
            ),
        )

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, empty, following)).otherwise(empty)


def upper_tail(z: Column) -> Column:
    """The probability that a standard normal value exceeds ``z`` (error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = reduce(lambda s, c: (s + c) * t, (-1.821255978, 1.781477937, -0.356563782, 0.319381530), 1.330274429 * t)
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def non_randomness(text: Column) -> Column:
    """The p-value of the battery: small for a string that its encoding would hardly make by chance.

    The smallest p-value of the three tests, times three.
    """
    text = F.translate(text, "-_", "+/")
    alphabet = reduce(lambda rest, e: F.when(text.rlike(e[0]), e[1]).otherwise(rest), ENCODINGS[-2::-1], F.lit(ENCODINGS[-1][1]))
    n, k = F.length(text), F.length(alphabet)
    at = F.transform(F.sequence(F.lit(1), n), lambda i: F.position(F.substring(text, i, F.lit(1)), alphabet) - 1)
    ahead = F.zip_with(F.slice(at, F.lit(1), n - 1), F.slice(at, F.lit(2), n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + of(v))

    uses = total(F.sequence(F.lit(1), k), lambda i: F.pow(n - F.length(F.replace(text, F.substring(alphabet, i, F.lit(1)), F.lit(""))), 2))
    uniform = (uses * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    high = total(at, lambda v: F.when(v * 2 >= k, 1.0).otherwise(0.0))
    changes = total(ahead, lambda p: F.when((p["a"] * 2 >= k) != (p["b"] * 2 >= k), 1.0).otherwise(0.0))
    mean = 2 * high * (n - high) / n
    spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
    runs = F.abs(changes - mean) / spread

    centre = (k - 1) / 2
    serial = total(ahead, lambda p: (p["a"] - centre) * (p["b"] - centre)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(upper_tail(uniform), 2 * upper_tail(runs), 2 * upper_tail(F.abs(serial))))


def text_limits(tested: DataFrame) -> dict[int, int]:
    """For each length class, the first step of p-values that counts as text.

    Steps are tenths of a power of ten; the bounded table of their counts is all that leaves Spark.
    """
    counts = tested.groupBy("length_class", "step").count().collect()
    limits = {}
    for group in {r.length_class for r in counts}:
        steps = sorted(((r.step, r["count"]) for r in counts if r.length_class == group), reverse=True)
        total, seen, limits[group] = sum(n for _, n in steps), 0, MAX_STEP + 1
        for step, n in steps:
            seen += n
            if 10 ** (-step / STEPS_PER_DECADE) <= FALSE_DISCOVERIES * seen / total:
                limits[group] = step
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every text as ``spans``, an array of (start, place, kind, end, found).

    Kinds are ``assign`` (a name such as password with its value, of MIN_VALUE characters or
    more), ``access``, ``hex`` and ``random``. Places are code points, ends exclusive; spans are
    in order of start, then kind. A random string inside a span of another kind isn't repeated.
    A null text counts as empty and gives an empty array, one row for each input row.
    """
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= MIN_VALUE)
    found = docs.select(
        "doc_id",
        F.array_sort(F.concat(assign, spans(text, ACCESS, "access"), spans(text, HEX, "hex"))).alias("known"),
        spans(text, CANDIDATE, "random").alias("candidates"),
    )

    def judged(c: Column) -> Column:
        step = F.floor(-F.log10(F.greatest(non_randomness(c["found"]), F.lit(1e-300))) * STEPS_PER_DECADE)
        length = c["end"] - c["start"]
        return F.struct(
            c.alias("span"),
            sum((F.when(length >= limit, 1).otherwise(0) for limit in LENGTH_CLASSES), F.lit(0)).alias("length_class"),
            F.least(step, F.lit(MAX_STEP)).cast("int").alias("step"),
        )

    found = stored(found.withColumn("tested", F.transform("candidates", judged)).drop("candidates"), "secrets")
    limits = text_limits(found.select(F.explode("tested").alias("t")).select("t.length_class", "t.step"))

    def is_random(t: Column) -> Column:
        limit = reduce(lambda rest, g: F.when(t["length_class"] == g[0], g[1]).otherwise(rest), limits.items(), F.lit(0))
        inside = F.exists("known", lambda s: (s["start"] <= t["span"]["start"]) & (s["end"] >= t["span"]["end"]))
        return (t["step"] < limit) & ~inside

    random = F.transform(F.filter("tested", is_random), lambda t: t["span"])
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
