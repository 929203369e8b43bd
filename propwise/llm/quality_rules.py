"""Quality rules whose thresholds follow the corpus, per language and source.

Counts are taken of every whole text. The rates made from them go into
quantile sketches per language and source, which merge across tasks and, over
all sources, into one sketch per language. A document fails a rule when its
rate lies far outside the middle half of its own group and of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.llm.hashed_words import hashed_words, shingles

REPEAT_WINDOW = 8
#: Rate: its definition, and the least width that its middle half is taken to have.
RATES = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbols": ("n_symbols / n_words", 0.05),
    "exclamations": ("n_exclamations / n_words", 0.05),
    "capitals": ("n_capitals / word_chars", 0.05),
    "repeated_lines": ("n_dup_lines / n_words", 0.01),
    "repeated_words": ("n_repeat_words / n_words", 0.075),
}
#: Widths of the middle half that a rate may lie beyond it.
REACH = 4.0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_capitals")
_SLICE = 500


def _marks(characters: bytes) -> np.ndarray:
    marks = np.zeros(256, np.int64)
    marks[list(characters)] = 1
    return marks


_SYMBOLS, _EXCLAMATIONS, _CAPITALS = _marks(b"#*$%&|<>"), _marks(b"!"), _marks(bytes(range(65, 91)))
_IN_WORD = np.ones(256, np.int64)
_IN_WORD[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = 0  # blanks, and the later bytes of a code point


def _repeated(words: np.ndarray) -> int:
    """Words in windows that occur twice or more."""
    grams = shingles(words, REPEAT_WINDOW)
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WINDOW, -1)
    return int((edges.cumsum() > 0).sum())


def _counts(texts: list[bytes]) -> Iterator[tuple[int, ...]]:
    words, first = hashed_words(texts)
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
        yield (int(b - a), int(bytes_of @ _IN_WORD), int(bytes_of @ _SYMBOLS), len(lines) - len(set(lines)),
               _repeated(words[a:b]) if b - a > REPEAT_WINDOW else 0, int(bytes_of @ _EXCLAMATIONS), int(bytes_of @ _CAPITALS))


def text_counts(text: Column) -> Column:
    """Struct of the counts in ``COUNTS``; a null text has none of anything."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        known = [(t or "").encode() for t in texts]
        return pd.DataFrame([c for i in range(0, len(known), _SLICE) for c in _counts(known[i:i + _SLICE])], columns=list(COUNTS))
    return counts(F.coalesce(text, F.lit("")))


def _fences(groups: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    columns = []
    for rate, (_, least) in RATES.items():
        low, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        columns += [(low - reach).alias(f"{rate}_low{suffix}"), (high + reach).alias(f"{rate}_high{suffix}")]
    return groups.select(*keys, *columns)


def adaptive_verdict(counted: DataFrame) -> DataFrame:
    """Add ``within``: whether every rate of a document lies inside the fences of its group or of its language.

    ``counted`` has lang, source and the counts. Null languages and sources
    form groups of their own. Documents without words have no rates and pass.
    """
    some_words = F.col("n_words") > 0
    rated = counted.withColumns({r: F.when(some_words, F.expr(f"try_divide({d.replace(' / ', ', ')})")) for r, (d, _) in RATES.items()})
    rated = rated.withColumns({f"_{k}": F.coalesce(F.concat(F.lit("="), k), F.lit("")) for k in ("lang", "source")})
    sketches = rated.filter(some_words).groupBy("_lang", "_source").agg(*(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    languages = sketches.groupBy("_lang").agg(*(F.kll_merge_agg_double(r).alias(r) for r in RATES))
    fences = _fences(sketches, ["_lang", "_source"], "").join(_fences(languages, ["_lang"], "_all"), "_lang")
    inside = F.lit(True)
    for r in RATES:
        inside = inside & F.coalesce(F.col(r).between(F.least(f"{r}_low", f"{r}_low_all"), F.greatest(f"{r}_high", f"{r}_high_all")), F.lit(True))
    return rated.join(fences, ["_lang", "_source"], "left").withColumn("within", inside).select(*counted.columns, *RATES, "within")
