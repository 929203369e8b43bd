"""Exact n-gram Jaccard join by adaptive multi-match prefixes.

Two documents link when the sets of their word n-grams have a Jaccard
similarity of at least ``percent`` / 100. All n-grams have one global order,
frequent ones last. Linked sets must share n-grams among their first ones: one
among the shortest possible prefixes, or k among prefixes that are k - 1 longer.
Documents whose prefixes hold frequent n-grams, and so would meet many
candidates, get longer prefixes and need as many more matches. So do long
documents, whose many prefix n-grams meet unrelated documents by chance.

Of documents with equal sets, the one with the smallest id stands for the
others. Large groups of near copies are never compared pair by pair. First each
n-gram's documents are compared with one of them, if they meet it through enough
n-grams; the links found there join most of a group. Only pairs of documents
that are then still in different components are compared in full, so no link
between components is lost. A few bits per document rule out most pairs that
differ too much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwise.llm.components import components
from propwise.llm.hashed_words import hashed_words, mixed, shingles
from propwise.llm.shared import settled, texts_of

#: The most frequent n-grams, whose approximate counts every task knows: 16 bytes each.
FREQUENT = 1 << 18
#: Most matches asked for frequent n-grams, reached when a document's prefix meets 1,000 others or more.
MOST_MATCHES = 4
#: Prefix n-grams for which one more match is asked, since long prefixes also meet others by chance.
PER_MATCH = 50
#: N-grams in more documents than this have their documents' bits compared before a pair is made; for others that costs more than it saves.
FEW_DOCUMENTS = 16
#: N-grams counted in more documents than this aren't gathered in one task to see which of those are of similar size.
MANY_DOCUMENTS = 1000
#: Bits, in parts of 32,768, of the filters that tell tasks which documents to compare or to leave out.
FILTER_PARTS = 1024
#: Documents whose n-grams are made at once.
_SLICE = 500


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer words counts as one n-gram."""
    for at in range(0, len(texts), _SLICE):
        words, first = hashed_words([t.lower() for t in texts[at:at + _SLICE]])
        grams = shingles(words, width)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(grams[a:b - width + 1] if b - a >= width else shingles(words[a:b], b - a) if b > a else words[:0])


def _set_key(grams: np.ndarray) -> bytes:
    """128 bits that differ between different sets."""
    return (grams.sum(dtype=np.uint64).tobytes() + mixed(grams).sum(dtype=np.uint64).tobytes()) if len(grams) else b""


def _sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, since each document becomes many rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            yield batch.slice(at, _SLICE)


def _parities(grams: np.ndarray) -> np.ndarray:
    """256 bits, as four integers: whether an odd number of n-grams falls on each.

    Two sets' bits differ in at most as many places as the sets have n-grams of their own.
    """
    odd = np.bincount((grams >> np.uint64(32) & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _first_copies(batch: pa.RecordBatch, width: int, seen: set[bytes]) -> Iterator[tuple[int, np.ndarray, bytes, bool]]:
    """(doc_id, set, key, whether the task sees the set for the first time in a row with doc_id)."""
    for part in _sliced([batch]):
        for doc_id, grams in zip(part.column(0).to_pylist(), _sets(texts_of(part.column(1)), width), strict=True):
            key = _set_key(grams)
            yield doc_id, grams, key, doc_id is not None and key not in seen
            if doc_id is not None:
                seen.add(key)


def _repeated(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur more than once, and how often; sorts ``grams`` in place."""
    grams.sort()
    runs = np.flatnonzero(np.diff(np.pad(grams[1:] == grams[:-1], 1))).reshape(-1, 2)
    return grams[runs[:, 0]], runs[:, 1] - runs[:, 0] + 1


def _survey(documents: DataFrame, width: int) -> DataFrame:
    """One row per document (its set's size, key and parities), and one per n-gram repeated within a batch (its count)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            ids, sizes, keys, parities, new = [], [], [], [], [np.zeros(0, np.uint64)]
            for doc_id, grams, key, first in _first_copies(batch, width, seen):
                ids.append(doc_id)
                sizes.append(len(grams))
                keys.append(key)
                parities.append(_parities(grams))
                if first:
                    new.append(grams)
            joined = np.concatenate(new)
            new.clear()
            grams, counts = _repeated(joined)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*ids, *grams.view(np.int64).tolist()], pa.int64()), pa.array([*sizes, *counts.tolist()], pa.int64()),
                 pa.array([*keys, *[None] * len(grams)], pa.binary()), pa.array([*parities, *[None] * len(grams)], pa.list_(pa.int64()))],
                names=["id", "n", "key", "parities"])
    return documents.mapInArrow(run, "id long, n long, key binary, parities array<long>")


def _slot() -> Column:
    """The bit of a filter that stands for ``id``."""
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_PARTS * 32768))


def _filter_bits(ids: DataFrame) -> np.ndarray:
    """A filter with the bit of every ``id`` set, a row of bytes for each part."""
    parts = (ids.select(_slot().alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((FILTER_PARTS + 1, 4096), np.uint8)
    for r in parts:
        bits[r["part"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return bits


def _with_places(documents: DataFrame) -> DataFrame:
    """(id, text) of documents with an id, and where a filter has their bits."""
    return (documents.filter("doc_id is not null").withColumn("id", F.col("doc_id")).withColumn("slot", _slot())
            .select("id", "text", F.bitmap_bucket_number("slot").alias("part"), F.bitmap_bit_position("slot").alias("position")))


def _having_bit(batch: pa.RecordBatch, bits: bytes, value: int) -> pa.RecordBatch:
    """The rows of a batch made by ``_with_places`` whose bit has this value."""
    part, position = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3))
    found = np.frombuffer(bits, np.uint8).reshape(-1, 4096)[part, position // 8] >> (position % 8).astype(np.uint8) & 1
    return batch.filter(pa.array(found == value))


def _prefixes(documents: DataFrame, width: int, percent: int, frequent: np.ndarray, counts: np.ndarray, left_out: bytes) -> DataFrame:
    """Prefix n-grams: ``gram``, its document's ``id``, size ``n`` and ``matches`` needed, its position ``pos``.

    Documents whose bit is set in the filter ``left_out`` give none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in (_having_bit(b, left_out, 0) for b in _sliced(batches)):
            parts = []
            for doc_id, grams, _, first in _first_copies(batch, width, seen):
                n = len(grams)
                if not n or not first:
                    continue
                at = np.searchsorted(frequent, grams)
                common = (frequent[np.minimum(at, len(frequent) - 1)] == grams) if len(frequent) else np.zeros(n, bool)
                often = np.flatnonzero(common)
                many = np.zeros(n, bool)
                many[often] = counts[at[often]] > MANY_DOCUMENTS
                often = often[np.argsort(counts[at[often]], kind="stable")]
                order = np.concatenate([np.flatnonzero(~common), often])
                shortest = n - -(-percent * n // 100) + 1
                cost = int(counts[at[order[:shortest][common[order[:shortest]]]]].sum())
                matches = min(max(min(MOST_MATCHES, len(str(cost))), 1 + shortest // PER_MATCH), n)
                order = order[:shortest + matches - 1]
                k = len(order)
                parts.append((grams[order].view(np.int64), np.full(k, doc_id), np.full(k, n), np.full(k, matches), np.arange(k), many[order]))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                types = (np.int64, np.int64, np.int32, np.int32, np.int32, bool)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, types, strict=True)],
                                                 names=["gram", "id", "n", "matches", "pos", "many"])
    return _with_places(documents).mapInArrow(run, "gram long, id long, n int, matches int, pos int, many boolean")


def _could_link(a: str, b: str, percent: int, matches: str):
    """Whether sets that share an n-gram at these positions can still overlap enough, given earlier matches."""
    return F.expr(f"least({a}.n - {a}.pos, {b}.n - {b}.pos) + {matches} - 1 "
                  f">= ceil({percent} * ({a}.n + {b}.n) / {100 + percent}.0D - 1e-9)")


def _few_differences(a: str, b: str, percent: int):
    """Whether the parities of two sets allow them to be similar enough."""
    different = " + ".join(f"bit_count({a}.parities[{i}] ^ {b}.parities[{i}])" for i in range(4))
    return F.expr(f"{different} <= {100 - percent} * ({a}.n + {b}.n) / {100 + percent}.0D + 1e-9")


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b), a settled table, whose sets are similar enough."""
    bits = _filter_bits(pairs.select(F.col("a").alias("id")).union(pairs.select("b"))).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (_having_bit(b, bits, 1) for b in _sliced(batches)):
            if batch.num_rows:
                sets = [s.view(np.int64) for s in _sets(texts_of(batch.column(1)), width)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "grams"])
    sets = _with_places(documents).mapInArrow(run, "id long, grams array<long>")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links. A null or empty
    text, or one without words, has no n-gram and no link. Rows with the same
    doc_id count as one document that links whenever one of its texts does;
    rows without doc_id belong to no component.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    survey = settled(_survey(documents, width))
    top = (survey.filter("key is null").groupBy("id").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "id").limit(FREQUENT).toPandas())
    frequent = top["id"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, counts = frequent[order], top["n"].to_numpy(np.int64)[order]

    rows = survey.filter("key is not null")
    firsts = rows.filter("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = settled(rows.alias("r").join(firsts.filter("copies > 1").alias("f"), "key").filter("id <> first")
                     .select("id", "first").distinct())
    # An id with several sets keeps its n-grams: those of its other sets aren't in the first copy.
    several = rows.filter("n > 0 and id is not null").groupBy("id").agg((F.min("key") != F.max("key")).alias("several")).filter("several").select("id")
    spare = settled(copies.join(several, "id", "left_anti").select("id"))
    # Where a bit also stands for a document that is needed, a spare copy stays and is compared like any other.
    left_out = (_filter_bits(spare) & ~_filter_bits(rows.filter("n > 0 and id is not null").join(spare, "id", "left_anti"))).tobytes()

    # An n-gram links a document only to others of similar size, and if there are any, the next smaller or larger one is.
    # Frequent n-grams needn't be gathered for that.
    by_size = Window.partitionBy("gram", F.when(F.col("many"), F.col("id"))).orderBy("n")
    similar = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    shared = settled(_prefixes(documents, width, percent, frequent, counts, left_out).withColumn("similar", similar)
                     .filter("many or similar").select("gram", "id", "n", "matches", "pos"))

    hubs = shared.groupBy("gram").agg(F.min(F.struct((F.col("pos") / F.col("n")).alias("place"), "id", "n", "pos")).alias("h"))
    hubs = hubs.select("gram", "h.id", "h.n", "h.pos")
    # A pair may meet through fewer n-grams here than it shares, so half of the matches will do.
    stars = settled(shared.alias("a").join(hubs.alias("b"), "gram").filter("a.id <> b.id").filter(_could_link("a", "b", percent, "a.matches"))
                    .groupBy(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
                    .agg(F.count_distinct("gram").alias("found"), F.min("a.matches").alias("needed"))
                    .filter("2 * found >= needed").select("a", "b"))
    links = settled(_links(stars, documents, width, percent))
    joined = components(links)

    labelled = settled(shared.join(joined, shared["id"] == joined["node"], "left")
                       .select("gram", "id", "n", "matches", "pos", F.coalesce("component", "id").alias("c")).distinct())
    # The largest component of an n-gram's documents is compared with the others, never with itself.
    sizes = labelled.groupBy("gram", "c").count()
    main = sizes.groupBy("gram").agg(F.max(F.struct("count", "c")).alias("m"), F.count("*").alias("k"), F.sum("count").alias("documents"))
    main = main.filter("k > 1").select("gram", F.col("m.c").alias("main"), "documents")
    parities = rows.filter("n > 0").select("id", "parities").distinct()
    # Both uses below read one shuffle of these rows, as they filter them alike.
    mixed_grams = labelled.filter("id is not null and c is not null").join(main, "gram")
    level = "least(a.matches, b.matches)"
    beyond = " and ".join(f"{s}.pos < {s}.n - ceil({percent} * {s}.n / 100.0D - 1e-9) + {level}" for s in "ab")

    def meetings(grams: DataFrame) -> DataFrame:
        return (grams.filter("c <> main").alias("a").join(grams.alias("b"), "gram")
                .filter("a.c <> b.c and (b.c = b.main or a.id < b.id)").filter(beyond).filter(_could_link("a", "b", percent, level)))
    met = [F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), "gram", F.expr(level).alias("needed")]
    often = mixed_grams.filter(F.col("documents") > FEW_DOCUMENTS).join(parities, "id")
    across = (meetings(mixed_grams.filter(F.col("documents") <= FEW_DOCUMENTS)).select(*met)
              .union(meetings(often).filter(_few_differences("a", "b", percent)).select(*met))
              .groupBy("a", "b").agg(F.count_distinct("gram").alias("found"), F.min("needed").alias("needed"))
              .filter("found >= needed").join(stars, ["a", "b"], "left_anti").select("a", "b"))
    links = links.union(_links(settled(across), documents, width, percent)).union(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    final = components(links)
    return (rows.join(final, rows["id"] == final["node"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
