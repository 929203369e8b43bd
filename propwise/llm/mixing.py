"""Mix sources to target weights, cut at each source's exact word budget.

Documents get hash-random keys. Within a source they are ordered by key, in
ranges of keys that spread any source evenly over tasks; sums per
range give every document the number of words before it. A source's target is
taken as whole epochs plus the documents up to the remaining budget; the
document at the cut gives only the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwise.llm.shared import settled

MAX_EPOCHS = 2.0


def source_targets(totals: DataFrame, share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, each source's words in the mix, to one row (weight, source_size) per source.

    Targets add up to ``share`` times all words and follow the weights, but no
    source gives more than ``max_epochs`` times its words; what it can't give
    is shared out among the others by weight until no target is above that.
    Only sums over the sources reach the driver.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    budget, level, capped = None, 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = totals.agg(F.sum("source_size").alias("words"), F.count_if(full).alias("capped"),
                         F.sum(F.when(full, cap)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        budget = share * (row["words"] or 0)
        if row["capped"] == capped or not row["free"]:
            break
        capped, level = row["capped"], (budget - (row["given"] or 0.0)) / row["free"]
    return totals.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(level))).cast("double"))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float, key: Column,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with ``source`` and ``size``.

    ``weights`` has one row (source, weight) per source; null is a source like
    any other. ``key`` gives 64-bit hashes that differ between documents; equal
    inputs give equal mixes, however many tasks there are. ``taken`` counts the words that the mix takes of a
    document, repeats included; documents without words give none. An empty
    table gives an empty mix.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed = documents.withColumns({"_key": F.shiftrightunsigned(key, 1), "_group": group,
                                   "_bucket": F.floor(F.shiftrightunsigned(key, 40) * (buckets / float(1 << 24)))})
    sums = settled(keyed.groupBy("source", "_group", "_bucket").agg(F.sum("size").alias("_words")))
    totals = sums.groupBy("source", "_group").agg(F.sum("_words").alias("source_size"))
    totals = settled(totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
                     .select("_group", "source_size", "weight"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0)))
               .join(source_targets(totals, share, max_epochs), "_group")
               .select("_group", "_bucket", "_offset", "source_size", "target"))
    within = Window.partitionBy("_group", "_bucket").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    ahead = F.col("_offset") + F.coalesce(F.col("_ahead"), F.lit(0))
    return (keyed.withColumn("_ahead", F.sum("size").over(within))
            .join(offsets, ["_group", "_bucket"])
            .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - ahead))).cast("long"))
            .drop("_key", "_bucket", "_ahead", "_group", "_offset"))


def cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """(source, weight): sources in code-point order, null last, weigh ``cycle`` over and over.

    One task numbers the distinct sources, one small row for each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    return (documents.select("source").distinct()
            .withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))))


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The mix as rows: each document as often as taken, the last copy cut to the words still due.

    A cut text joins its words with single spaces; ``n_chars`` follows the text.
    """
    copy = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    due = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(due < F.col("size"), F.array_join(F.slice(words, F.lit(1), due), " ")).otherwise(F.col("text"))
    return (mixed.filter(F.col("taken") > 0).withColumn("_copy", copy)
            .withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).drop("_copy"))
