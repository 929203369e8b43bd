"""Pack tokenized documents into sequences by minimum bin slack.

Which pieces share a sequence depends only on their lengths. There are at most
``capacity`` different ones, so the counts per length, a table of bounded size,
say all that packing needs. Per bin, subset sums over the available lengths,
held as bits of an integer, find the fullest combination around the longest
piece left; it is removed as often as the counts allow. Pieces then take their
places by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwise.llm.shared import settled, texts_of

#: Distinct words whose ids a worker remembers, about 220 bytes each; then it forgets the later half, as frequent words come early.
REMEMBERED_WORDS = 1_000_000
#: Texts that a worker holds as Python objects at once.
TEXTS_AT_ONCE = 500
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, _block int, _nth long"


class WordIds:
    """Token ids of texts by a tokenizer that never joins text across blanks, word by word.

    Ids are remembered per word, so each distinct word is tokenized about once.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def _learn(self, words: list[bytes]) -> None:
        """Full stops and commas after a letter are tokens of their own, so stems are looked up without them."""
        stems = {w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalpha() else w for w in words}
        new = [w for w in {*stems, b".", b","} if w not in self.known]
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update(zip(new, (np.array(c.ids, "<u4").tobytes() for c in coded), strict=True))
        for w in words:
            if w not in self.known:
                self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]

    def __call__(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        words = text.split()
        if missing := [w for w in set(words) if w not in self.known]:
            if len(self.known) > self.remembered:
                self.known = dict(islice(self.known.items(), self.remembered // 2))
                missing = [w for w in set(words) if w not in self.known]
            self._learn(missing)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str, remembered: int) -> WordIds:
    return WordIds(path, remembered)


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, folder: str | None = None,
                 remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Tokenize (doc_id, text) and cut what is longer than ``capacity`` tokens.

    Each document's ids end with id 0, so a null or empty text is one token.
    ``vocabulary`` is a file in ``folder``, by default the folder that
    TOKENIZER_DIR names on each worker. ``_block`` and ``_nth`` number the
    pieces of one length within a task. With fewer ``remembered`` words a
    worker takes less memory and more time.
    """
    at_once = TEXTS_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), remembered)
        block, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in (b.slice(k, at_once) for b in batches for k in range(0, b.num_rows, at_once)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = encode(text) + bytes(4)
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), block, seen[length]))
                    seen[length] += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=[c.split()[0] for c in PIECES.split(", ")])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def fullest_combination(left: dict[int, int], capacity: int) -> list[int]:
    """The longest length left with those others that leave the least room beside it."""
    first = max(left)
    mask, goal = (1 << (capacity + 1)) - 1, 1 << capacity
    sums, steps = 1 << first, []
    for length in sorted(left, reverse=True):
        for _ in range(min(left[length] - (length == first), (capacity - first) // length)):
            wider = sums | (sums << length) & mask
            if wider == sums:
                break
            steps.append((length, sums))
            sums = wider
            if sums & goal:
                break
        if sums & goal:
            break
    total, chosen = sums.bit_length() - 1, [first]
    for length, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def bin_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of bins that use it."""
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        chosen = fullest_combination(left, capacity)
        need = {k: chosen.count(k) for k in set(chosen)}
        times = min(left[k] // n for k, n in need.items())
        plan.append((chosen, times))
        for k, n in need.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Runs of ranks, sorted by (length, first rank), with their first sequence and their offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    rows.sort()
    return tuple(np.array(c, np.int64) for c in zip(*rows, strict=True))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of ``token_pieces``.

    Sequences hold at most ``capacity`` tokens, without gaps. The driver gets
    one count per length, ``capacity`` rows at most. No piece is dropped.
    """
    pieces = settled(pieces)
    blocks = settled(pieces.groupBy("length", "_block").count())
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = (pieces.join(blocks, ["length", "_block"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("_before") + F.col("_nth")).alias("_rank")))
    places = _places(bin_plan(counts, capacity)) if counts else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = places
        firsts = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (3, 5))
            at = np.empty(len(length), np.int64)
            for k in np.unique(length):
                own = length == k
                at[own] = firsts[k] + np.searchsorted(ranks[firsts[k]:firsts[k + 1]], rank[own], "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
