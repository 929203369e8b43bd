"""Fingerprints that tell which paragraphs two versions of a text differ in.

A text's distinct paragraphs are hashed, and each digest is added to three
cells of a small table: a count, the digests and their checksums, the latter two
by exclusive or. Subtracting one version's cells from the other's cancels what
they share. A cell left with a single digest gives it away; taking that digest
out of its other cells frees the next, until all differences are known. When
there are too many for the cells, both versions are sketched again with more. Only filled cells are kept, so wide tables cost little, and most
differences come out at once. Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwise.llm.shared import named, settled

#: Cells of a stored fingerprint; a multiple of three.
CELLS = 24
GROWTH = 4
ROUNDS = 40
#: A paragraph ends at a line break or a sentence's end, in scripts that end sentences by a blank at every blank. Stretches without
#: such marks are divided where a long word starts with the letter that the word before ended in, about once in 50 words.
PARAGRAPH_END = (r"\x20(?:(?<=[.!?…؟۔।॥።။։\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\x20)|(?<=(\p{L})\x20)(?=\1\p{L}{5}))"
                 r"|\n+|(?<=[。！？｡])")


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; none for null or empty texts."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _entries(digests: Column, cells: Column, sign: Column | None = None) -> Column:
    """The three cells of each digest; ``digests`` may hold structs of digest and count, whose counts are then taken off."""
    third = F.floor(cells / 3)

    def of(d: Column) -> Column:
        digest, count = (d, F.lit(1)) if sign is None else (d["digest"], -d["count"])
        return F.array(*(F.struct((F.pmod(F.xxhash64(digest, F.lit(j)), third) + j * third).cast("int").alias("cell"), count.alias("count"),
                                  digest.alias("digest"), F.xxhash64(digest, F.lit(-1)).alias("check")) for j in range(3)))
    return F.flatten(F.transform(digests, of))


def _merged(entries: Column) -> Column:
    """One entry per cell, sorted by cell, without those that cancelled out."""
    def both(x: Column, y: Column) -> Column:
        return F.struct(x["cell"].alias("cell"), (x["count"] + y["count"]).alias("count"), x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
                        x["check"].bitwiseXOR(y["check"]).alias("check"))

    def by_cell(e: Column) -> Column:
        ends = F.filter(F.transform(e, lambda x, i: F.when(F.coalesce(F.get(e, i + 1)["cell"] != x["cell"], F.lit(True)), i)), lambda i: i.isNotNull())

        def cell(ends: Column) -> Column:
            def one(end: Column, k: Column) -> Column:
                first = F.coalesce(F.get(ends, k - 1), F.lit(-1)) + 1
                return F.when(first == end, F.get(e, end)).otherwise(F.aggregate(F.slice(e, first + 1, end - first), F.get(e, end), both))
            return F.transform(ends, one)
        return named(ends, cell)
    return F.filter(named(F.sort_array(entries), by_cell), lambda c: (c["count"] != 0) | (c["digest"] != 0) | (c["check"] != 0))


def sketch(digests: Column, cells: Column) -> Column:
    """The filled cells of a table of ``cells`` cells."""
    return _merged(_entries(digests, cells))


def difference(a: Column, b: Column, cells: Column) -> Column:
    """Struct ``found``, the digests in only one of two sketches with count 1 (first) or -1 (second), and ``whole``, whether that is all."""
    negative = F.transform(b, lambda c: F.struct(c["cell"].alias("cell"), (-c["count"]).alias("count"), c["digest"].alias("digest"), c["check"].alias("check")))
    start = F.struct(_merged(F.concat(a, negative)).alias("left"), F.array().cast("array<struct<digest:bigint,count:int>>").alias("found"), F.lit(False).alias("stuck"))

    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["left"], lambda c: (F.abs(c["count"]) == 1) & (F.xxhash64(c["digest"], F.lit(-1)) == c["check"]))
        bare = named(single, lambda s: F.array_distinct(F.transform(s, lambda c: F.struct(c["digest"].alias("digest"), c["count"].alias("count")))))
        return F.when(state["stuck"] | (F.size(state["left"]) == 0), state).otherwise(named(bare, lambda new: F.when(
            F.size(new) == 0, F.struct(state["left"].alias("left"), state["found"].alias("found"), F.lit(True).alias("stuck"))).otherwise(F.struct(
                _merged(F.concat(state["left"], _entries(new, cells, F.lit(-1)))).alias("left"), F.concat(state["found"], new).alias("found"), F.lit(False).alias("stuck")))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel,
                       lambda s: F.struct(s["found"].alias("found"), (F.size(s["left"]) == 0).alias("whole")))


def written_sketch(cells: Column) -> Column:
    """A sketch as text; equal sketches and only they give equal texts."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c["cell"], c["count"], F.lower(F.hex(c["digest"])))), " ")


def likeness(pairs: DataFrame) -> DataFrame:
    """Add ``near`` to rows with the paragraph digests ``a`` and ``b``: shared paragraphs among all of both, from their sketches.

    Fingerprints of ``CELLS`` cells are subtracted first, those in ``a_cells`` and
    ``b_cells`` if the rows have them. Only pairs whose differences don't all come
    out are sketched again, with two cells for each paragraph, then more, until
    they do. ``cells`` tells how many it took. Two texts without paragraphs are alike (1).
    """
    for c in "ab":
        if f"{c}_cells" not in pairs.columns:
            pairs = pairs.withColumn(f"{c}_cells", sketch(F.col(c), F.lit(CELLS)))
    changed = F.col("_d.changed")
    both = (F.col("_paragraphs") - changed) / 2

    def stored(rows: DataFrame, found: Column) -> DataFrame:
        """``rows`` with how many digests differ, or null. Only then are their digests needed, and stored, once more."""
        known = named(found, lambda d: F.struct(F.when(d["whole"], F.size(d["found"])).alias("changed")))
        return settled(rows.withColumn("_d", known).withColumns({c: F.when(F.col("_d.changed").isNull(), F.col(c)) for c in "ab"})
                       .drop("a_cells", "b_cells"))
    # As many paragraphs as one text has more than the other differ at least. More than there are cells can't all come out.
    few = F.abs(F.size("a") - F.size("b")) <= CELLS
    tried = stored(pairs.withColumns({"cells": F.lit(CELLS), "_paragraphs": F.size("a") + F.size("b")}),
                   F.when(few, difference(F.col("a_cells"), F.col("b_cells"), F.lit(CELLS))))
    done = None
    while True:
        known = tried.filter("_d.changed is not null").withColumn("near", F.coalesce(F.try_divide(both, both + changed), F.lit(1.0))).drop("_d", "_paragraphs", "a", "b")
        done = known if done is None else done.union(known)
        rest = tried.filter("_d.changed is null").withColumn("cells", F.greatest(GROWTH * F.col("cells"), 2 * F.col("_paragraphs")))
        if rest.isEmpty():
            return done
        # Entries that aren't merged yet subtract just like sketches.
        tried = stored(rest, difference(_entries(F.col("a"), F.col("cells")), _entries(F.col("b"), F.col("cells")), F.col("cells")))


def with_next(documents: DataFrame) -> DataFrame:
    """Add ``next``, the text of the next row by doc_id; the last row's is that of the first.

    Rows are dealt into blocks of neighbouring ids, as many as there are shuffle
    partitions. Each block also gets the first row of the block after it.
    Rows with equal doc_id are ordered by their texts' hashes, null ids come first.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    block = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>"), lambda c: c <= F.col("doc_id")))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("block", F.when(F.col("doc_id").isNull(), 0).otherwise(block))
    placed = placed.withColumn("place", F.struct(F.lit(0), "doc_id", F.xxhash64("text")))
    firsts = placed.groupBy("block").agg(F.min_by("text", "place").alias("text"))
    ring = Window.orderBy("block")
    after = firsts.select("block", F.coalesce(F.lead("text").over(ring), F.first("text").over(ring)).alias("text"))
    ends = after.select(F.lit(None).cast("long").alias("doc_id"), "text", "block", F.struct(F.lit(1), F.lit(None).cast("long"), F.lit(0).cast("long")).alias("place"))
    return (placed.union(ends).withColumn("next", F.lead("text").over(Window.partitionBy("block").orderBy("place")))
            .filter("place.col1 = 0").select("doc_id", "text", "next"))
