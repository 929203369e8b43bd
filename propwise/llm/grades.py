"""Grade texts by ordinal regression on hashed letter sequences.

A cumulative-link model has one weight per hashed sequence, shared by all
grades, and ordered thresholds: the chance that a text's grade exceeds k is the
logistic function of its score less threshold k. From these come the expected
grade and the chance of at least a given grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from propwise.llm.hashed_words import mixed

SLOTS = 1 << 16
#: Lengths in bytes of the sequences that are hashed.
LENGTHS = (3, 6)
STEPS = 150
_SLICE = 1 << 20


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray


def _slots(text: bytes) -> np.ndarray:
    """Hashed slot of every sequence of a text, which is padded to hold at least one."""
    raw = np.frombuffer(b" " + text + b" " * max(LENGTHS), np.uint8).astype(np.uint64)
    out = []
    for length in LENGTHS:
        code = np.zeros(len(raw) - length + 1, np.uint64)
        for k in range(length):
            code = code << np.uint64(8) | raw[k:k + len(code)]
        out.append((mixed(code + np.uint64(length)) % np.uint64(SLOTS)).astype(np.int32))
    return np.concatenate(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(texts: list[bytes], grades: list[int], levels: int, ridge: float = 1e-4) -> GradeModel | None:
    """Fit by gradient steps with momentum; None unless there are at least two different grades.

    A text's score is the mean of its sequences' weights, with the slot counts
    under a square root, so one repeated line doesn't outweigh the rest.
    """
    if len(set(grades)) < 2:
        return None
    rows, columns, values = [], [], []
    for i, text in enumerate(texts):
        slot, value = _features(text)
        rows.append(np.full(len(slot), i, np.int32))
        columns.append(slot)
        values.append(value)
    row, column, value = map(np.concatenate, (rows, columns, values))
    y = np.array(grades)[:, None] > np.arange(levels - 1)
    share = np.clip(y.mean(0), 0.001, 0.999)
    thresholds = np.log((1 - share) / share)
    w, m, v = (np.zeros(SLOTS) for _ in range(3))
    for step in range(1, STEPS + 1):
        score = np.bincount(row, value * w[column], len(texts))
        error = _sigmoid(score[:, None] - thresholds) - y
        g = np.bincount(column, value * error.sum(1)[row], SLOTS) / len(texts) + ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.5 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        thresholds = np.maximum.accumulate(thresholds + 0.5 * error.mean(0))
    return GradeModel(w, thresholds)


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(SLOTS, np.int64)
    for at in range(0, max(1, len(text)), _SLICE):
        counts += np.bincount(_slots(text[at:at + _SLICE]), minlength=SLOTS)
    slot = np.flatnonzero(counts)
    value = np.sqrt(counts[slot])
    return slot.astype(np.int32), (value / np.linalg.norm(value)).astype(np.float32)


def grade_chances(text: Column, model: GradeModel, levels: int) -> Column:
    """Array of the chances that the grade is at least 1, 2, ... ``levels`` - 1; null texts count as empty."""
    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            slot, value = _features((t or "").encode())
            out.append(_sigmoid(value @ model.weights[slot] - model.thresholds))
        return pd.Series(out)
    return chances(F.coalesce(text, F.lit("")))
