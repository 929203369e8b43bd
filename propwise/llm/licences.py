"""Find licence notices by the Dice coefficient over word bigrams, with column expressions alone.

A text is normalised to lower-case words, whatever lines they stand on. For each
template, windows of words are compared that start and end with bigrams of the
template and hold enough of them; most texts have no such window. Where notices
overlap, the one that explains most words counts.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.llm.licence_texts import NOTICES, TEXTS
from propwise.llm.shared import named

ALIKE = 0.8
_WINDOW = "array<struct<rank:double,licence:string,start:int,end:int,likeness:double>>"


def _template_bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _windows(known: Column, licence: str, template: list[str], alike: float) -> Column:
    """The most alike window from each place where a run of the template's bigrams starts, if alike enough.

    ``known`` has the places (at, pair) of all templates' bigrams. Repeated
    bigrams of the template count once, all others each time.
    """
    pairs = sorted(set(template))
    n, narrow = len(pairs), alike / (2 - alike)
    fewest, longest = math.ceil(n * narrow - 1e-9), math.floor(n / narrow + 1e-9) + len(template) - n

    def of(own: Column) -> Column:
        def starts(x: Column, i: Column) -> Column:
            last = F.get(own, i + fewest - 1)["at"]
            before = F.when(i > 0, F.get(own, i - 1)["at"])
            return F.when((last - x["at"] < longest) & F.coalesce(before < x["at"] - 1, F.lit(True)), i)

        def best(i: Column) -> Column:
            first = F.get(own, i)["at"]

            def step(state: Column, x: Column) -> Column:
                seen = F.when(F.array_contains(state["seen"], x["pair"]), state["seen"]).otherwise(F.concat(state["seen"], F.array(x["pair"])))

                def scored(seen: Column) -> Column:
                    size = F.size(seen)
                    others = x["at"] - first - state["own"]
                    likeness = 2.0 * size / (n + size + others)
                    window = F.struct((-likeness).alias("unlike"), x["at"].alias("end"), size.alias("shared"))
                    return F.struct(seen.alias("seen"), (state["own"] + 1).alias("own"), F.least(state["best"], window).alias("best"))
                return named(seen, scored)
            none = F.struct(F.lit(0.0).alias("unlike"), F.lit(0).alias("end"), F.lit(0).alias("shared"))
            start = F.struct(F.array().cast("array<string>").alias("seen"), F.lit(0).alias("own"), none.alias("best"))
            near = F.filter(F.slice(own, i + 1, F.lit(longest)), lambda x: x["at"] - first < longest)
            return F.aggregate(near, start, step, lambda s: F.struct(
                (s["best"]["unlike"] * s["best"]["shared"]).alias("rank"), F.lit(licence).alias("licence"), first.alias("start"),
                s["best"]["end"].alias("end"), (-s["best"]["unlike"]).alias("likeness")))
        found = F.transform(F.filter(F.transform(own, starts), lambda i: i.isNotNull()), best)
        return F.filter(found, lambda w: w["likeness"] >= alike - 1e-9)
    return named(F.filter(known, lambda x: x["pair"].isin(pairs)), of)


def _apart(windows: Column) -> Column:
    """Windows by rank, without those that overlap an earlier one."""
    return F.aggregate(F.array_sort(windows), F.array().cast(_WINDOW), lambda kept, w: F.when(
        F.exists(kept, lambda k: (k["start"] <= w["end"]) & (w["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(w)).cast(_WINDOW)))


def licence_notices(text: Column, notices: list[tuple[str, str]], alike: float = ALIKE) -> Column:
    """Array of (line, licence, likeness) for the notices in ``text``, by the line they start on, counted from 0.

    Null or empty texts have no notice; templates of under two words match nothing.
    """
    templates = [(name, b) for name, t in notices if (b := _template_bigrams(t))]
    none = F.array().cast("array<struct<line:int,licence:string,likeness:double>>")
    if not templates:
        return none
    text = F.lower(F.coalesce(text, F.lit("")))
    every = sorted({b for _, pairs in templates for b in pairs})

    def known(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(every), F.struct(i.alias("at"), p.alias("pair")))), lambda x: x.isNotNull())

    def placed(windows: Column) -> Column:
        # Each word's place among words and line breaks, less its place among words, is its line.
        tokens = F.regexp_extract_all(text, F.lit(r"[a-z0-9]+|\n"), F.lit(0))
        places = F.filter(F.transform(tokens, lambda t, i: F.when(t != "\n", i)), lambda i: i.isNotNull())
        return F.when(F.size(windows) == 0, none).otherwise(named(places, lambda p: F.transform(
            F.array_sort(F.transform(_apart(windows), lambda w: F.struct(w["start"].alias("start"), w["licence"].alias("licence"), w["likeness"].alias("likeness")))),
            lambda w: F.struct((F.get(p, w["start"]) - w["start"]).alias("line"), w["licence"].alias("licence"), w["likeness"].alias("likeness")))))
    words = F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")
    windows = named(named(words, known), lambda k: F.when(F.size(k) == 0, F.array().cast(_WINDOW)).otherwise(
        F.concat(*(_windows(k, name, pairs, alike) for name, pairs in templates))))
    return named(windows, placed)


def with_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES + TEXTS) -> DataFrame:
    """Add ``notices`` to documents with ``text``."""
    return documents.withColumn("notices", licence_notices(F.col("text"), notices))
