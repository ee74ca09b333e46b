"""Drawing the documents that resemble a target, by importance resampling.

Every run of words falls into one of a fixed number of buckets.  How much more
frequent a bucket is in the target than in all documents is its gain, and an
array of gains scores a document by one lookup per word.  A document's score is
its weight plus fixed noise for its id, so the highest scores are a draw without
replacement in proportion to the weights.

The highest scores get exact ranks by a parallel sort with regular sampling: each
task sorts a run of its own, rows at regular places in all runs give the bounds of
equal segments, each segment is merged in one task, and the sizes of those before
it lead to the ranks.  Segments below the last rank to draw are not moved at all.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.llm.common import store, text_batches

BUCKETS = 10_000
# Bytes of words: digits, letters (A-Z in lower case) and all of other scripts; the rest separates.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Rows that one task may sort to find the bounds between segments.
MAX_SAMPLES = 1_000_000


def word_buckets(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to ``longest`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    found = list(map(crc32, words))
    for n in range(2, longest + 1):
        found += [crc32(b" ".join(words[at:at + n])) for at in range(len(words) - n + 1)]
    return len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(word_buckets(text, longest)[1], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": filled, "n": counts[filled]})

    totals = text_batches(texts.select("text")).mapInPandas(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in totals.collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the documents."""
    s_all, t_all = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def fixed_noise(doc_id: Column, seed: str) -> Column:
    """Gumbel noise in thousandths, always the same for an id; a null id counts as empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((part + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, drawn: int, total: int) -> DataFrame:
    """``rows`` with ``rank`` 1 to ``drawn`` by falling ``score``, then by ``doc_id``; null beyond.

    ``total`` is the number of rows.  A null id sorts first among equal scores.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("n_features")]
    runs = store(rows.coalesce(parts).sortWithinPartitions(*order), "sorted-runs")

    step = max(1, total // min(parts * parts, MAX_SAMPLES))
    samples = runs.where(runs.metadataColumn("_metadata")["row_index"] % step == 0).select("score", "doc_id", "n_features")
    placed = samples.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    every = max(1, -(-total // step) // parts)
    bounds = sorted((-r.score, -1 << 63 if r.doc_id is None else r.doc_id)
                    for r in placed.where(F.col("place") % every == 0).collect())  # about one per segment

    @F.pandas_udf("int")
    def segment_of(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_left(bounds, key) for key in zip((-score).tolist(), doc_id.tolist())], dtype="int32")

    runs = runs.withColumn("segment", segment_of("score", F.coalesce("doc_id", F.lit(-1 << 63))))
    sizes = runs.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("segment", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    runs = runs.join(F.broadcast(starts), "segment")  # one row per segment
    place = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    high = runs.where(F.col("before") < drawn).withColumn("rank", place)
    low = runs.where(F.col("before") >= drawn).withColumn("rank", F.lit(None).cast("long"))
    return high.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(low) \
        .select(*rows.columns, "rank")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1,
                     min_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row of
    ``docs (doc_id, text)``; ``rank`` is null where nothing was drawn.  A
    null text has no words.  Repeated ids and rows are drawn one by one, and
    other columns are ignored.  Counts cover all documents and all of ``target (text)``.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [(words, len(buckets), gains[buckets].sum()) for words, buckets in
                 (word_buckets(text, longest) for text in texts)]
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    weighed = text_batches(docs.select("doc_id", weigh("text").alias("w"))).select("doc_id", "w.*")
    scored = store(weighed.withColumn("score", F.col("weight") + fixed_noise(F.col("doc_id"), seed)), "scored")
    long_enough = scored.where(F.col("n_words") >= min_words)
    total = long_enough.count()
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(long_enough, percent * total // 100, total).unionByName(short).drop("n_words")
