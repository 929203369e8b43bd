"""Languages of single and mixed texts made up here from invented syllables, and the labelling against every sequence of labels."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from propwise.llm import jobs, languages
from propwise.llm.shared import open_to_workers

#: Invented languages: two share a script.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["sch", "eit", "ung", "ber", "ast"], "cc": ["при", "ска", "ло", "вен"]}


def sentence(lang, count, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    return [(i, sentence(lang, rng.randint(3, 60), rng), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]


def test_spans_of_mixed_texts(spark, labelled):
    open_to_workers(spark)
    rng = random.Random(3)
    model = languages.fit_languages(spark.createDataFrame([*labelled, (None, None, "aa"), (1, "x", None)], "doc_id long, text string, lang string"), 1000)
    parts = [("aa", 20), ("bb", 30), ("cc", 5), ("aa", 12)]
    texts = [" ".join(sentence(lang, n, rng) for lang, n in parts), "12 + 3 !", None, "", sentence("bb", 1, rng) + " 42", sentence("cc", 3000, rng)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["f"] for r in rows.select("i", languages.text_languages(F.col("text"), model).alias("f")).orderBy("i").collect()]
    assert [(s["lang"], s["words"]) for s in got[0]["spans"]] == parts
    assert [s["first_word"] for s in got[0]["spans"]] == [0, 20, 50, 55]
    assert [r["lang"] for r in got[1:]] == ["und", "und", "und", "bb", "cc"]
    assert got[1]["score"] == 0 and all(0 <= r["score"] <= 1 for r in got)
    assert rows.select(languages.text_languages(F.col("text"), None).alias("f")).select("f.lang").distinct().collect() == [("und",)]


def test_labels_have_the_best_sum():
    rng = np.random.default_rng(1)
    firsts = np.array([0, 5, 5, 6, 12])
    scores, priors = rng.normal(size=(12, 3)) * 12, rng.normal(size=3)
    got = languages._best_labels(scores.astype(np.float32), firsts, priors)
    for a, b in itertools.pairwise(firsts):
        if a < b:
            def total(path, at=a):
                return priors[path[0]] + sum(scores[at + i, x] for i, x in enumerate(path)) - languages.SWITCH_PENALTY * sum(x != y for x, y in itertools.pairwise(path))
            assert tuple(got[a:b]) == max(itertools.product(range(3), repeat=b - a), key=total)


def test_held_out_accuracy_and_empty_tables(spark, labelled, tmp_path):
    for name, rows in (("some", [(i, t, lang, "x") for i, t, lang in labelled]), ("none", []), ("unlabelled", [(1, "ka lo", None, "x")])):
        spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    known = {i: lang for i, _, lang in labelled}
    got = [r for r in jobs.predict_languages(spark, f"{tmp_path}/some").collect() if r["held_out"]]
    assert len(got) > 40 and all(r["lang_pred"] == known[r["doc_id"]] for r in got)
    assert jobs.predict_languages(spark, f"{tmp_path}/none").collect() == []
    assert jobs.predict_languages(spark, f"{tmp_path}/unlabelled").first()["lang_pred"] == "und"
