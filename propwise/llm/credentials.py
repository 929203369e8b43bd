"""Find secrets in texts: known credential shapes, and strings too random to be text.

Everything is built from column expressions.

Known shapes are assignments to a credential name, access key ids and long
hexadecimal strings. Beyond them, every long run of code characters goes through
three randomness tests for the encoding that its characters suggest:

* chi-squared: are all characters of the alphabet used evenly?
* runs: does the kind of character (digit, small letter, capital, mark; vowel or
  not where all are letters of one case) change as often as by chance?
* serial correlation: does a character tell the next one, by its place in the
  alphabet or on the keyboard?

A string in which a test finds order, such as a counter, a keyboard walk or a
repetition, is no secret. Short words pass such tests by chance, though. So the
first two statistics are also compared with their spread in ordinary code
strings, and combined into one p-value: how rarely an identifier or a path looks
this random. False discoveries are controlled (Benjamini-Hochberg) within each
range of lengths, so that the many short strings don't hide long ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.llm.shared import named

#: Kind: pattern, the group whose length counts, and its least length. Kinds in order of rank.
SHAPES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Encoding: pattern, size of its alphabet, by how much chi-squared (in standard deviations) grows with each character of
#: ordinary code, and how often a run ends in ordinary code and by chance. The first that fits a string counts. Letters of one case are often
#: long compound words, which have more consonants in a row than identifiers do.
ENCODINGS = {
    "hex": (r"[0-9a-f]+|[0-9A-F]+", 16, 0.08, 0.10, 0.47),
    "letters": (r"[a-z]+|[A-Z]+", 26, 0.07, 0.60, 0.31),
    "mixed letters": (r"[A-Za-z]+", 52, 0.15, 0.27, 0.50),
    "base36": (r"[a-z0-9]+|[A-Z0-9]+", 36, 0.10, 0.13, 0.41),
    "base62": (r"[A-Za-z0-9]+", 62, 0.16, 0.28, 0.62),
    "base64": (r".+", 64, 0.25, 0.26, 0.63),
}
KINDS = r"[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]+"
VOWELS = r"(?i)[aeiou]+|[^aeiou]+"
_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"
#: Keys from left to right, row by row, ten in each.
_KEYBOARD = "1234567890qwertyuiopasdfghjkl;zxcvbnm,./"
#: Standard deviations from chance at which a test finds order. Chi-squared is skewed, so it gets more.
ORDER, UNEVEN = 3.3, 4.0
#: Spread of chi-squared and of the number of runs in ordinary code, times the root of the length, and their weights.
SPREADS, WEIGHTS = (0.42, 0.36), (1, 2)
FALSE_DISCOVERIES = 0.05
#: Lengths at which a new range begins.
LENGTHS = (20, 28, 40, 64, 128)
PLACES = "array<struct<start:int,new:boolean,end:int,value:string>>"
#: Characters of a text that are looked through to cut a piece from it.
_CHUNK = 1000
#: p-values are counted in steps of a tenth of a decade, down to 10**-30.
_STEPS = 300


def _running(values: Column, both: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in as many passes as the length has binary digits."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(passes, values, lambda s, k: F.transform(
        s, lambda x, i: F.coalesce(both(x, F.get(s, i - F.pow(F.lit(2), k).cast("int"))), x)))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of (start, end, value) of a pattern's matches, in code points, end exclusive; ``value`` is the text of the group."""
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    sizes = F.transform(found, F.char_length)
    ends = _running(F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), sizes, lambda gap, n: F.char_length(gap) + n), lambda x, y: x + y)
    parts = F.arrays_zip(ends.alias("end"), sizes.alias("size"), values.alias("value"))
    spans = F.transform(parts, lambda p: F.struct((p["end"] - p["size"]).alias("start"), p["end"].alias("end"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _span(match: Column, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit([*SHAPES, RANDOM].index(kind)).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def _apart(matches: Column, spans: Column) -> Column:
    """Those matches that overlap none of ``spans``."""
    def place(x: Column, new: bool, value: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.lit(new).alias("new"), x["end"].alias("end"), value.alias("value"))

    def free(places: Column) -> Column:
        ends = _running(F.transform(places, lambda x: F.when(x["new"], 0).otherwise(x["end"])), F.greatest)
        starts = F.reverse(_running(F.reverse(F.transform(places, lambda x: F.when(x["new"], 2**31 - 1).otherwise(x["start"]))), F.least))
        return named(F.struct(ends.alias("ends"), starts.alias("starts")), lambda known: F.filter(
            places, lambda x, i: x["new"] & (F.get(known["ends"], i) <= x["start"]) & (F.get(known["starts"], i) >= x["end"])))
    both = F.concat(F.transform(spans, lambda x: place(x, False, F.lit(""))), F.transform(matches, lambda x: place(x, True, x["value"])))
    return named(F.array_sort(both), free)


def _serial_correlation(places: Column) -> Column:
    """Correlation of neighbouring numbers; 1 if all are the same."""
    zero = F.struct(*(F.lit(0.0).alias(c) for c in ("sum", "squares", "products", "last")))

    def step(s: Column, x: Column) -> Column:
        return F.struct((s["sum"] + x).alias("sum"), (s["squares"] + x * x).alias("squares"), (s["products"] + s["last"] * x).alias("products"), x.alias("last"))

    def correlation(s: Column) -> Column:
        n = F.size(places)
        mean = s["sum"] / n
        ends = F.get(places, F.lit(0)) + s["last"]
        return F.coalesce(F.try_divide(s["products"] - mean * (2 * s["sum"] - ends) + (n - 1) * mean * mean, s["squares"] - n * mean * mean), F.lit(1.0))
    return F.aggregate(places, zero, step, correlation)


def randomness(value: Column) -> Column:
    """p-value of the hypothesis that a code string is ordinary or orderly; small means random. Null without any letter."""
    encoding = None
    for pattern, *figures in reversed(ENCODINGS.values()):
        this = F.struct(*(F.lit(float(x)).alias(c) for x, c in zip(figures, ("size", "growth", "ordinary", "chance"), strict=True)))
        encoding = this if encoding is None else F.when(value.rlike(f"^(?:{pattern})$"), this).otherwise(encoding)
    n = F.char_length(value)
    characters = F.regexp_extract_all(value, F.lit("."), F.lit(0))
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2)))
    one_case = value.rlike("^(?:[a-z]+|[A-Z]+)$") & ~value.rlike("^(?:[a-f]+|[A-F]+)$")
    changes = F.when(one_case, F.regexp_count(value, F.lit(VOWELS))).otherwise(F.regexp_count(value, F.lit(KINDS))) - 1
    small = F.regexp_extract_all(F.lower(value), F.lit("."), F.lit(0))
    serial = F.greatest(*(F.abs(_serial_correlation(F.transform(small, of))) for of in (
        lambda c: F.position(c, F.lit(_ALPHABET)).cast("double"), lambda c: ((F.position(c, F.lit(_KEYBOARD)) + 9) % 10).cast("double"))))

    def p_value(t: Column) -> Column:
        e, steps = t["encoding"], n - 1
        free = e["size"] - 1
        uneven = (e["size"] / n * t["squares"] - n - free) / F.sqrt(2 * free * steps / n)
        expected = e["chance"] * steps
        few = (expected - t["changes"]) / F.sqrt(expected * (1 - e["chance"]))
        orderly = (uneven > UNEVEN) | (few > ORDER) | (t["serial"] * F.sqrt(n) > ORDER)
        even = (e["growth"] * n - uneven) / (SPREADS[0] * F.sqrt(n))
        changing = (t["changes"] - e["ordinary"] * steps) * F.signum(e["chance"] - e["ordinary"]) / (SPREADS[1] * F.sqrt(steps))
        z = (WEIGHTS[0] * even + WEIGHTS[1] * changing) / math.hypot(*WEIGHTS)
        # The upper tail of the normal distribution, to a few percent.
        return F.when(orderly | (z <= 0), 1.0).otherwise(0.5 * F.exp(-0.717 * z - 0.416 * z * z))
    tests = F.struct(encoding.alias("encoding"), squares.alias("squares"), changes.alias("changes"), serial.alias("serial"))
    return F.when(value.rlike("[A-Za-z]"), named(tests, p_value))


def _length_range(n: Column) -> Column:
    return sum(((n >= k).cast("int") for k in LENGTHS), F.lit(0))


def secret_candidates(documents: DataFrame) -> DataFrame:
    """Add ``_known``, the spans of known shapes, and ``_tested``, other code strings with their range and p-value step.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))

    def shaped(kind: str, pattern: str, group: int, least: int) -> Column:
        return F.transform(F.filter(_matches(text, pattern, group), lambda m: F.char_length(m["value"]) >= least), lambda m: _span(m, kind))
    known = F.array_sort(F.concat(*(shaped(kind, *shape) for kind, shape in SHAPES.items())))

    def tested(match: Column) -> Column:
        step = F.floor(-10 * F.log10(F.greatest(named(match["value"], randomness), F.lit(1e-100))))
        return F.struct(_span(match, RANDOM).alias("span"), _length_range(match["end"] - match["start"]).alias("lengths"),
                        F.least(F.lit(_STEPS), step).cast("int").alias("step"))
    # ``least`` skips nulls, so strings that aren't tested are left out before.
    others = F.filter(_matches(text, CANDIDATE), lambda m: m["value"].rlike("[A-Za-z]"))
    return (documents.withColumn("_known", known)
            .withColumn("_tested", F.transform(named(others, lambda o: F.when(F.size(o) > 0, _apart(o, F.col("_known")))
                                                     .otherwise(F.array().cast(PLACES))), tested)))


def discovery_steps(candidates: DataFrame) -> dict[int, int]:
    """Per range of lengths, the least p-value step that keeps false discoveries in bounds.

    Counts per range and step, a table of bounded size, stand for all p-values.
    """
    counts = (candidates.filter(F.size("_tested") > 0).select(F.explode("_tested").alias("t"))
              .groupBy("t.lengths", "t.step").count().collect())
    least: dict[int, int] = {}
    for lengths in {r["lengths"] for r in counts}:
        own = {r["step"]: r["count"] for r in counts if r["lengths"] == lengths}
        total, found = sum(own.values()), 0
        for step in sorted(own, reverse=True):
            found += own[step]
            if total * 10 ** (-step / 10) <= FALSE_DISCOVERIES * found:
                least[lengths] = step
    return least


def with_secrets(candidates: DataFrame, steps: dict[int, int]) -> DataFrame:
    """Replace the candidates by ``secrets``, all spans by start, then kind, and ``known_secrets``, those of known shapes."""
    def holds(t: Column) -> Column:
        return sum((((t["lengths"] == k) & (t["step"] >= s)).cast("int") for k, s in steps.items()), F.lit(0)) > 0
    found = F.transform(F.filter("_tested", holds), lambda t: t["span"])
    return (candidates.withColumn("secrets", F.array_sort(F.concat("_known", found)))
            .withColumnRenamed("_known", "known_secrets").drop("_tested"))


def written_spans(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that ``spans`` cover, overlaps merged, replaced by ``mark``."""
    def cut(chunks: Column, start: Column, length: Column) -> Column:
        first, skipped = F.floor(start / _CHUNK).cast("int"), start % _CHUNK
        near = F.slice(chunks, first + 1, F.floor((skipped + length) / _CHUNK).cast("int") + 1)
        return F.substring(F.array_join(near, ""), skipped + 1, length)

    def pieces(t: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            at = F.coalesce(F.get(t["ends"], i - 1), F.lit(0))
            return F.when(span["start"] >= at, F.concat(cut(t["chunks"], at, span["start"] - at), F.lit(mark))).otherwise("")
        last = F.element_at(t["ends"], -1)
        return F.concat(F.array_join(F.transform(spans, before), ""), cut(t["chunks"], last, F.char_length(text) - last))
    parts = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0)).alias("chunks"),
                     _running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends"))
    return F.when(F.size(spans) > 0, named(parts, pieces)).otherwise(text)
