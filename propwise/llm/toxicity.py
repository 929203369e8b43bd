"""Toxicity by compression distance: which class's dictionary shortens a text more?

One zstandard dictionary is trained on toxic and one on ordinary text. A text
is cut into short windows of words, each compressed with either dictionary.
Toxic wording matches the toxic dictionary, so its windows come out shorter
there; a logistic calibration turns the numbers of such windows into a score.

The dictionaries are trained on the fragments that set the classes apart:
letter sequences far more frequent in documents of one class than of the other.
Only their content is used, not their entropy tables, so that a difference in
length comes from matches alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 6
WINDOW_WORDS = 3
DICTIONARY_BYTES = 2048
#: Window gains above this many bytes count as this many.
TOP_GAIN = 12
#: Every window ends with this run, so it always compresses and each match counts in full.
_TAIL = bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _words(text: bytes) -> list[bytes]:
    return [b" " + w + b" " for w in text.lower().split()]


def _grams(word: bytes) -> list[bytes]:
    return [word[i:i + GRAM] for i in range(max(1, len(word) - GRAM + 1))]


def _telling(own: list[bytes], other: list[bytes]) -> set[bytes]:
    """Letter sequences in at least 1% of a class's texts and 8 times as often as in the other's."""
    a, b = (Counter(g for t in texts for g in {g for w in set(_words(t)) for g in _grams(w)}) for texts in (own, other))
    return {g for g, n in a.items() if n >= 0.01 * len(own) and n / len(own) >= 8 * (b[g] + 1) / len(other)}


def _fragments(text: bytes, telling: set[bytes]) -> bytes:
    out = []
    for w in _words(text):
        hits = [i for i, g in enumerate(_grams(w)) if g in telling]
        if hits:
            out.append(w[hits[0]:hits[-1] + GRAM])
    return b"".join(out)


def _dictionary(own: list[bytes], other: list[bytes]) -> bytes:
    telling = _telling(own, other)
    samples = [s for s in (_fragments(t, telling) for t in own) if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()[-DICTIONARY_BYTES * 3 // 4:]
    except zstandard.ZstdError:  # too few samples to choose from: they all fit
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" " * 8


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=5, strategy=zstandard.STRATEGY_DFAST, window_log=14, hash_log=12, chain_log=12,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    d.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=d)


class _Gains:
    """Bytes by which the toxic dictionary shortens the windows of a text, summed up as features."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic).compress, _compressor(ordinary).compress

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        windows = [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " + _TAIL for i in range(0, max(1, len(words)), WINDOW_WORDS)]
        gains = np.array([len(self.ordinary(w)) - len(self.toxic(w)) for w in windows])
        n = len(gains)
        reach = np.bincount(np.clip(gains, 0, TOP_GAIN - 1), minlength=TOP_GAIN)[::-1].cumsum()[::-1]
        top = np.sort(gains)[::-1][:3]
        return np.concatenate([np.log1p(reach[2:]), np.log((reach[2:9] + 0.02) / n), [np.log1p(n), top[0], top.mean(), gains.mean()]])


def fit_toxicity(toxic: list[bytes], ordinary: list[bytes], toxic_share: float) -> ToxicityModel | None:
    """Train dictionaries and calibration; None unless there are texts of both classes.

    ``toxic_share`` is the share of toxic texts among all labelled ones, which
    the two lists need not reflect.
    """
    if not toxic or not ordinary:
        return None
    dictionaries = _dictionary(toxic, ordinary), _dictionary(ordinary, toxic)
    gains = _Gains(*dictionaries)
    x = np.array([gains(t) for t in (*toxic, *ordinary)])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    mean, scale = x.mean(0), x.std(0) + 1e-9
    x = np.c_[(x - mean) / scale, np.ones(len(x))]
    weight = np.where(y == 1, toxic_share / len(toxic), (1 - toxic_share) / len(ordinary)) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (weight * (y - p)) - w)
    return ToxicityModel(*dictionaries, mean, scale, w)


def labelled_texts(documents: DataFrame, labels: DataFrame, per_class: int, max_chars: int) -> tuple[list[bytes], list[bytes], float]:
    """Up to ``per_class`` texts of each class (``toxic`` 1 and 0), and the toxic share of all labels.

    The sample is the same on every run: the lowest hashes of doc_id. Only
    texts of up to ``max_chars`` characters serve as examples, which bounds
    what the driver holds; scoring has no such limit.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = None
    for value in (1, 0):
        part = labels.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .filter(F.char_length("text") <= max_chars).select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    toxic, ordinary = ([r["text"].encode() for r in rows if r["toxic"] == value] for value in (1, 0))
    return toxic, ordinary, counts.get(1, 0) / max(1, sum(counts.values()))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic, from all its windows; null counts as empty.

    Without a model, for lack of labels of either class, every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = _Gains(model.toxic, model.ordinary)
        for texts in batches:
            x = np.array([gains((t or "").encode()) for t in texts])
            logit = (x - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return score(F.coalesce(text, F.lit("")))
