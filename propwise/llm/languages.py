"""Languages of texts that may mix several.

Each word is scored for every language by its letter sequences. Its script, told
from ranges of code points, leaves only languages written in it. The Viterbi
algorithm then finds the labels of all words with the highest sum of scores less a
penalty for each change of language, so a foreign quotation becomes a span of its
own, while a single odd word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Scripts and the first and last code point of their main blocks.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)], "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)], "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)], "Hebrew": [(0x0590, 0x05FF)], "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)], "Bengali": [(0x0980, 0x09FF)], "Gurmukhi": [(0x0A00, 0x0A7F)], "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)], "Telugu": [(0x0C00, 0x0C7F)], "Kannada": [(0x0C80, 0x0CFF)], "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)], "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
#: Least share of a language's letters that a script needs to count as one it is written in.
SCRIPT_SHARE = 0.01
#: Lengths of the letter sequences that are counted, and the number of counters for each.
LENGTHS, COUNTERS = (2, 3, 4), 1 << 15
#: How much better a span must fit another language than its surroundings' to be labelled with it.
SWITCH_PENALTY = 12.0
_MERGERS = 16
_TOGETHER = 1 << 20
_OTHER = len(SCRIPTS) + 1
RESULT = "struct<lang: string, score: double, spans: array<struct<first_word: long, words: long, lang: string>>>"


class LanguageModel(NamedTuple):
    """Per language its log prior, log chances of letter sequences (a column each) and whether it is written in each script."""

    names: list[str]
    priors: np.ndarray
    chances: np.ndarray
    written_in: np.ndarray


class _Texts(NamedTuple):
    """Words of several texts: where each text's begin, each word's script and letters, where its sequences begin, and all sequences."""

    firsts: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    places: np.ndarray
    sequences: np.ndarray


@cache
def _script_of() -> np.ndarray:
    """Per code point: 0 unless it is a letter, else the number of its script."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    scripts = np.full(0x110000, _OTHER, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            scripts[first:last + 1] = number
    return scripts * letters


def _read(texts: list[str]) -> _Texts:
    points = np.frombuffer(("\n" + "\n".join(texts).lower() + "\n\n\n\n").encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t.lower()) + 1 for t in texts), np.int64, len(texts))
    firsts = np.searchsorted(starts, np.concatenate([[1], 1 + np.cumsum(lengths)]))
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return _Texts(firsts, empty, empty, np.zeros(1, np.int64), np.zeros((0, len(LENGTHS)), np.int64))
    scripts = _script_of()[points]
    known = np.where(scripts > 0, points, np.where(blank, 32, 48))  # digits and marks are all alike
    hashed, rolled = np.zeros((len(LENGTHS), len(points)), np.int64), np.zeros(len(points) - max(LENGTHS) + 1, np.int64)
    for i in range(max(LENGTHS)):
        rolled = (rolled * 1000003 + known[i:i + len(rolled)]) & 0xFFFFFFFFFF
        if i + 1 in LENGTHS:
            k = LENGTHS.index(i + 1)
            hashed[k, :len(rolled)] = (rolled * 40503 >> 13) % COUNTERS + k * COUNTERS
    # A word's sequences begin from the blank before it up to its last character but one, at least two of them.
    inside = ~blank
    inside[starts - 1] = True
    inside[ends - 1] = ends - starts == 1
    places = np.concatenate([[0], np.cumsum(inside)])
    letters = np.concatenate([[0], np.cumsum(scripts > 0)])
    return _Texts(firsts, np.maximum.reduceat(scripts, edges)[::2].astype(np.int64), letters[ends] - letters[starts],
                  np.append(places[starts - 1], places[-1]), hashed[:, inside].T)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about a million characters together, which bounds memory."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _TOGETHER or i == len(texts) - 1:
            yield texts[at:i + 1]
            at, size = i + 1, 0


def fit_languages(labelled: DataFrame, examples: int) -> LanguageModel | None:
    """Model of the languages in ``labelled`` (doc_id, text, lang), from about ``examples`` texts of each; None without any.

    Texts are picked by hashes of id and text. Their sequences are counted where they lie.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    total = sum(r["count"] for r in sizes)
    names = sorted(r["lang"] for r in sizes)
    share = {r["lang"]: examples / r["count"] for r in sizes}
    width = len(LENGTHS) * COUNTERS + _OTHER + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in pd.Series(batch["text"].to_pylist(), dtype=object).groupby(np.array(batch["lang"].to_pylist(), dtype=object)):
                own = sums.setdefault(lang, np.zeros(width, np.int64))
                for part in _groups(rows.tolist()):
                    read = _read(part)
                    own[:-_OTHER - 1] += np.bincount(read.sequences.ravel(), minlength=width - _OTHER - 1)
                    own[-_OTHER - 1:] += np.bincount(read.scripts, read.letters, _OTHER + 1).astype(np.int64)
        yield written(sums)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + np.frombuffer(counts, "<i8")
        yield written(sums)

    def written(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(sums), pa.string()), pa.array([s.astype("<i8").tobytes() for s in sums.values()], pa.binary())], ["lang", "counts"])

    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    picked = labelled.filter((F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)) < shares[F.col("lang")])
    counts = picked.select("text", "lang").mapInArrow(counted, "lang string, counts binary")
    for tasks in (_MERGERS, 1):
        counts = counts.repartition(tasks).mapInArrow(merged, "lang string, counts binary")
    found = {r["lang"]: np.frombuffer(r["counts"], "<i8") for r in counts.collect()}
    table = np.stack([found.get(n, np.zeros(width, np.int64)) for n in names], axis=1).astype(float)
    sequences, scripts = table[:-_OTHER - 1].reshape(len(LENGTHS), COUNTERS, -1) + 0.5, table[-_OTHER - 1:]
    written_in = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    written_in[0] = True
    written_in[~written_in.any(axis=1)] = True
    return LanguageModel(names, np.log([r["count"] / total for r in sorted(sizes, key=lambda r: r["lang"])]),
                         np.log(sequences / sequences.sum(axis=1, keepdims=True)).reshape(-1, len(names)).astype(np.float32) / len(LENGTHS), written_in)


def _word_scores(read: _Texts, model: LanguageModel) -> np.ndarray:
    """Score of every word in every language, at most 0 and 0 for the best; words without letters fit all alike."""
    sums = np.zeros((len(read.scripts), len(model.names)), np.float32)
    for k in range(len(LENGTHS)):
        sums += np.add.reduceat(model.chances[read.sequences[:, k]], read.places[:-1], axis=0)
    sums[~model.written_in[read.scripts]] = -1e4
    sums[read.letters == 0] = 0
    return sums - sums.max(axis=1, keepdims=True)


def _best_labels(scores: np.ndarray, firsts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """The best label of every word, all texts together word by word."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    starts, active = firsts[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    before = np.zeros(scores.shape, np.int16)
    own = np.arange(len(priors), dtype=np.int16)
    best = np.repeat(priors[None].astype(np.float32), len(order), axis=0)
    for t, n in enumerate(active):
        now = best[:n]
        if t:
            top = now.argmax(axis=1)
            changed = now[np.arange(n), top][:, None] - SWITCH_PENALTY
            before[starts[:n] + t] = np.where(now >= changed, own, top[:, None])
            np.maximum(now, changed, out=now)
        now += scores[starts[:n] + t]
    labels, current = np.zeros(len(scores), np.int16), best.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = current[:n]
        current[:n] = before[at, current[:n]] if t else current[:n]
    return labels


def _labelled(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float, list[dict]]]:
    read = _read(texts)
    if not len(read.scripts):
        yield from ((UNKNOWN, 0.0, []) for _ in texts)
        return
    scores, languages = _word_scores(read, model), len(model.names)
    labels = _best_labels(scores, read.firsts, model.priors)
    text = np.repeat(np.arange(len(texts)), np.diff(read.firsts))
    letters = np.bincount(text * languages + labels, read.letters, len(texts) * languages).reshape(-1, languages)
    totals = np.stack([np.bincount(text, scores[:, i], len(texts)) for i in range(languages)], axis=1) + model.priors
    likely = np.exp(totals - totals.max(axis=1, keepdims=True))
    chosen = (letters + likely / likely.sum(axis=1, keepdims=True) / 2).argmax(axis=1)
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(labels) != 0) | (np.diff(text) != 0)]))
    sizes, bounds = np.diff(np.append(begins, len(labels))), np.searchsorted(begins, read.firsts)
    for i, lang in enumerate(chosen):
        if not letters[i].sum():
            yield UNKNOWN, 0.0, []
            continue
        spans = [{"first_word": int(begins[k] - read.firsts[i]), "words": int(sizes[k]), "lang": model.names[labels[begins[k]]]} for k in range(bounds[i], bounds[i + 1])]
        sure = likely[i, lang] / likely[i].sum() if len(spans) == 1 else 1.0
        yield model.names[lang], float(letters[i, lang] / letters[i].sum() * sure), spans


def text_languages(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the language of most of a text's letters, a score from 0 to 1, and its spans of one language each.

    The score is that language's share of the letters; where the whole text is
    one span, it is how likely the language is against the others. Texts that
    are null or without letters, and all texts without a model, are ``und`` with
    score 0 and no spans. Words are counted from 0.
    """
    @F.pandas_udf(RESULT)
    def label(texts: pd.Series) -> pd.DataFrame:
        known = [t or "" for t in texts]
        return pd.DataFrame([r for part in _groups(known) for r in _labelled(part, model)], columns=["lang", "score", "spans"])
    if model is None:
        return F.from_json(F.lit(f'{{"lang": "{UNKNOWN}", "score": 0.0, "spans": []}}'), RESULT)
    return label(text)
