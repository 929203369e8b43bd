"""Named jobs: each applies one operator to the whole of its table.

Every job takes ``(spark, tables_dir)``, a folder of Parquet tables, and
returns one row per document or piece with figures a reader can check, not the
texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm import credentials, fingerprints, grades, jaccard_join, languages, licences, mixing, packing, periodic_runs, quality_rules, toxicity, whitening
from propwise.llm.shared import settled, table, word_count

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
MIX_SHARE = 1.5
MIX_WEIGHTS = (5.0, 2.0, 1.0)
TOXIC_SCORE = 0.5
#: Labelled texts of each class that train the toxicity model, and their greatest length.
TOXICITY_EXAMPLES = 3000
TOXICITY_EXAMPLE_CHARS = 50_000

#: Grades of a rated document: 0 unusable, 1 readable but toxic, 2 good.
GRADES = 3
#: Rated texts that train the grade model, and their greatest length.
GRADE_EXAMPLES = 2500
GRADE_EXAMPLE_CHARS = 20_000

#: Components that embeddings are whitened to, and steps into which a unit of an entry is divided.
COMPONENTS = 32
EMBEDDING_STEPS = 64
EMBEDDING_ORIGIN = 1_000_000
#: Entries count as no further from zero than this many steps, so that sums fit a long.
FURTHEST_STEP = 2.0**40

#: Texts of each language, about, that train the language model.
LANGUAGE_EXAMPLES = 4000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    documents = table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(documents, VOCABULARY, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def fitted_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """Model from the labelled documents that aren't held out."""
    return toxicity.fit_toxicity(*toxicity.labelled_texts(
        documents, labels.filter(~held_out(F.col("doc_id"))), TOXICITY_EXAMPLES, TOXICITY_EXAMPLE_CHARS))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones by compression distance."""
    documents = table(spark, tables_dir, "documents")
    model = fitted_toxicity(documents, table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    documents = table(spark, tables_dir, "documents")
    sized = settled(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     F.xxhash64("doc_id", "text").alias("key")))
    return (mixing.mix_sources(sized, mixing.cyclic_weights(sized, MIX_WEIGHTS), MIX_SHARE, F.col("key"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of 75% similarity between sets of five-word shingles."""
    return jaccard_join.near_duplicate_components(table(spark, tables_dir, "documents"), width=5, percent=75)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document: known shapes, and strings too random to be text."""
    candidates = settled(credentials.secret_candidates(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"))
    found = credentials.with_secrets(candidates, credentials.discovery_steps(candidates))

    def count(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, credentials.SHAPES), F.sha2(credentials.written_spans(F.col("known_secrets")), 256).alias("base_sha256"),
                        credentials.written_spans(F.col("secrets")).alias("spans"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes fixed and adaptive quality rules."""
    documents = table(spark, tables_dir, "documents")
    counted = settled(documents.select("doc_id", "lang", "source", quality_rules.text_counts(F.col("text")).alias("c"))
                      .select("doc_id", "lang", "source", "c.*"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (quality_rules.adaptive_verdict(counted)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("within")).alias("kept"), *quality_rules.RATES))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document that has any, and which licence comes first."""
    documents = licences.with_notices(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    return documents.select("doc_id", F.size("notices").alias("n_notices"), F.array_join(F.array_distinct("notices.licence"), ",").alias("licences"),
                            F.array_max("notices.likeness").alias("likeness"))


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is more likely good than not usable.

    Ratings come from the labels' two marks. The training texts are the lowest
    hashes of doc_id among labelled documents that aren't held out.
    """
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    chosen = (labels.filter("doc_id is not null and quality is not null and toxic is not null").filter(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min(grade).alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(GRADE_EXAMPLES))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .filter(F.char_length("text") <= GRADE_EXAMPLE_CHARS).select("doc_id", "text", "grade").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    model = grades.fit_grades([r["text"].encode() for r in rows], [r["grade"] for r in rows], GRADES)
    chances = grades.grade_chances(F.col("text"), model, GRADES) if model else F.array(*[F.lit(1.0)] * (GRADES - 1))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), chances.alias("c"))
            .select("doc_id", "held_out", F.aggregate("c", F.lit(0.0), lambda s, x: s + x).alias("expected_grade"),
                    F.element_at("c", 1).alias("usable"), F.element_at("c", GRADES - 1).alias("good"), (F.element_at("c", 1) >= 0.5).alias("kept")))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they, and the next document's, are.

    The edit replaces the last quarter of a text by the start of the next document.
    """
    documents = fingerprints.with_next(table(spark, tables_dir, "documents"))
    cut = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - cut), F.substring("next", F.lit(1), cut))
    digests = {f"d_{c}": fingerprints.paragraph_digests(F.col(c)) for c in ("text", "edited", "next")}
    cells = {f"f_{c}": fingerprints.sketch(F.col(f"d_{c}"), F.lit(fingerprints.CELLS)) for c in ("text", "edited", "next")}
    rows = settled(documents.withColumn("edited", edited).withColumns(digests)
                   .select("doc_id", F.monotonically_increasing_id().alias("row"), F.char_length("text").cast("long").alias("n_chars"),
                           F.sha2("edited", 256).alias("edited_sha256"), *digests, *(c.alias(name) for name, c in cells.items())))
    versions = rows.select("row", F.col("d_text").alias("a"), F.col("f_text").alias("a_cells"), F.explode(F.array(*(
        F.struct(F.lit(o).alias("other"), F.col(f"d_{o}").alias("b"), F.col(f"f_{o}").alias("b_cells")) for o in ("edited", "next")))).alias("v"))
    near = (fingerprints.likeness(versions.select("row", "a", "a_cells", "v.*")).groupBy("row")
            .agg(*(F.max(F.when(F.col("other") == o, F.col("near"))).alias(f"near_{o}") for o in ("edited", "next"))))
    written = [fingerprints.written_sketch(F.col(c)).alias(name) for c, name in (("f_text", "fingerprint"), ("f_edited", "edited_fingerprint"))]
    return rows.select("row", "doc_id", "n_chars", "edited_sha256", *written).join(near, "row").drop("row")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each, from entries rounded down to 64ths.

    Embeddings that are null, empty or hold a null or non-finite entry have no
    rows, nor have those of another length than most. Without any variance there are no rows at all.
    """
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * EMBEDDING_STEPS, F.lit(FURTHEST_STEP)), F.lit(-FURTHEST_STEP))) + EMBEDDING_ORIGIN)
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    vectors = table(spark, tables_dir, "embeddings").filter(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))
    usual = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = vectors.filter(F.size("x") == (usual["length"] if usual else 0))
    model = whitening.fit_whitening(vectors, "x", COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, "x", model)
    return (vectors.select("vec_id", whitening.whitened(F.col("x"), model).alias("w"))
            .select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document, its longest run of repeated words, and checksums of all runs and of the text collapsed to one period of each."""
    rows = documents.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    first = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"]))
                               .when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")), F.lit(0))
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period")))), "\n")
    return (rows.withColumn("longest", first)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), *(F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")),
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(written, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of those that name one."""
    documents = table(spark, tables_dir, "documents")
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.fit_languages(documents.select("doc_id", "text", "lang").filter(~kept_out), LANGUAGE_EXAMPLES)
    return (documents.select("doc_id", kept_out.alias("held_out"), languages.text_languages(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
