"""Periodic runs against a search of every period at every place, on texts made up here."""

import random

from pyspark.sql import functions as F

from propwise.llm.periodic_runs import periodic_runs
from propwise.llm.shared import open_to_workers


def brute_runs(words):
    """Start, length and least period of each stretch, by start, then period."""
    least = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= 12:
                least.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in least.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "  x  " * 9, ("a " * 50 + "b ") * 9]
    for _ in range(150):
        words = rng.choices([str(i) for i in range(rng.choice([1, 2, 3, 60]))], k=rng.choice([5, 13, 40, 150, 400]))
        start = rng.randrange(len(words))
        period = rng.randint(1, len(words) - start)
        if rng.random() < 0.7:
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts.append(" ".join("ab"[i.bit_count() % 2] for i in range(4096)))  # sums of its stretches collide
    return [*texts, texts[-2]]


def test_runs_equal_brute_force(spark):
    open_to_workers(spark)
    texts = made_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "runs int, text string").repartition(3)
    got = {r["runs"]: r["found"] for r in rows.withColumn("found", periodic_runs(F.col("text"))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert rows.limit(0).select(periodic_runs(F.col("text"))).count() == 0
