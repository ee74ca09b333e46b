"""Best-fit packing of documents into training sequences by exact-complement hashing.

Lengths are at most the sequence length, so a histogram of them is a small,
bounded summary of any corpus.  The plan is made on that histogram: for the
longest length left, the gap is filled exactly by one, two or three available
lengths where any such combination exists, and by the best fit otherwise; one
step places as many equal sequences as the counts allow.  Pieces are then
numbered within their length and look their place up in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.llm.common import freeing, store, text_batches, text_chunks
from ledgermend.llm.tokens import read_tokenizer, word_encoder

MAX_TOKENS = 4096
END_ID = 1
RANK_BITS = 44

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "task long, place long")


class LengthStock:
    """Available lengths with their counts, indexed for sums of one, two and three."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.top = len(counts) - 1
        self.have = self.mirror = 0
        for length in np.flatnonzero(counts):
            self._mark(int(length), True)

    def _mark(self, length: int, there: bool) -> None:
        bit, far = 1 << length, 1 << (self.top - length)
        self.have = self.have | bit if there else self.have & ~bit
        self.mirror = self.mirror | far if there else self.mirror & ~far

    def take(self, length: int, times: int = 1) -> None:
        self.left[length] -= times
        if (self.left[length] > 0) != (self.left[length] + times > 0):
            self._mark(length, bool(self.left[length] > 0))

    def longest(self, limit: int) -> int:
        """The longest available length of at most ``limit``, or 0."""
        return max((self.have & ((1 << (limit + 1)) - 1)).bit_length() - 1, 0)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths with this sum, the longer one first."""
        sums = self.have & (self.mirror >> (self.top - total))
        if total % 2 == 0 and self.left[total // 2] < 2:
            sums &= ~(1 << (total // 2))
        longer = sums.bit_length() - 1
        return (longer, total - longer) if sums else ()

    def complement(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that fill ``gap`` exactly."""
        if gap and self.left[gap] > 0:
            return (gap,)
        if gap > 1 and (two := self.pair(gap)):
            return two
        first = self.longest(gap - 2) if gap > 2 else 0
        while first * 3 >= gap and first:
            self.take(first)
            two = self.pair(gap - first)
            self.take(first, -1)
            if two:
                return (first, *two)
            first = self.longest(first - 1)
        return ()


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Plan sequences for ``counts[length]`` pieces of each length from 1 to the capacity.

    A row places ``times`` pieces of one length, those numbered from
    ``first_rank``, at ``offset`` of the sequences numbered from ``sequence``.
    """
    stock, capacity, sequence, rows = LengthStock(counts), len(counts) - 1, 0, []
    used = np.zeros(len(counts), np.int64)
    while longest := stock.longest(capacity):
        chosen, gap = [longest], capacity - longest
        stock.take(longest)
        while gap:
            more = stock.complement(gap)
            if not more:
                best = stock.longest(gap)
                if not best:
                    break
                more = (best,)
            for length in more:
                stock.take(length)
            chosen += more
            gap -= sum(more)
        again = min(int(stock.left[length]) // n for length, n in Counter(chosen).items())
        offset = 0
        for length in chosen:
            if again:
                stock.take(length, again)
            rows.append((length, used[length], again + 1, sequence, offset))
            used[length] += again + 1
            offset += length
        sequence += again + 1
    return pd.DataFrame(rows, columns=["length", "first_rank", "times", "sequence", "offset"])


def tokenize_pieces(docs: DataFrame, spec: str, max_tokens: int, end_id: int) -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``max_tokens``.

    ``place`` numbers the pieces of a length within their task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = word_encoder(spec), TaskContext.get().partitionId()
        seen: Counter = Counter()
        for batch in freeing(batches):
            doc_ids, texts, rows = batch["doc_id"].tolist(), batch["text"].tolist(), []
            for first, last in text_chunks(texts):
                for doc_id, ids in zip(doc_ids[first:last], encoder.encode(texts[first:last])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                        part = ids[start:start + 4 * max_tokens]
                        length = len(part) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task,
                                     seen[length]))
                        seen[length] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32",
                                              "task", "place"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    rows = text_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every document of ``docs (doc_id, text)`` into sequences of ``max_tokens``.

    A document's ids end with ``end_id``.  Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.  A null text counts
    as empty (one id), repeated rows are packed each, a null doc_id stays null,
    other columns are ignored, and an empty table gives no rows.
    """
    pieces = store(tokenize_pieces(docs, read_tokenizer(tokenizer_path), max_tokens, end_id),
                   "pack-pieces")
    blocks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts).sort_values(["length", "first_rank"])
    keys = (plan["length"].to_numpy(np.int64) << RANK_BITS) + plan["first_rank"].to_numpy(np.int64)
    sequence, offset = plan["sequence"].to_numpy(np.int64), plan["offset"].to_numpy(np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = (batch["length"].to_numpy(np.int64) << RANK_BITS) + batch["rank"].to_numpy(np.int64)
            at = np.searchsorted(keys, key, side="right") - 1
            yield batch.drop(columns="rank").assign(
                doc_id=batch["doc_id"].astype("Int64"),
                sequence_id=sequence[at] + key - keys[at], offset=offset[at])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = blocks.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                           .alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInPandas(place, "doc_id long, piece int, start long, length long, "
                                     "ids_crc32 long, sequence_id long, offset long")
