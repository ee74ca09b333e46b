"""Shared helpers: stored intermediate tables, row ids and bounded chunks of text."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.session import new_run_dir

# Characters of text that one vectorised step holds at a time.
CHUNK_CHARS = 500_000


def store(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    Cuts the lineage: a lost executor costs no more than the files' next reader.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Rows that Spark hands to a Python worker at a time.
BATCH_ROWS = 300


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session's Arrow batches cut to ``BATCH_ROWS`` rows if they are larger.

    Texts are long; the usual 10,000 rows would fill a worker's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= BATCH_ROWS:
        df.sparkSession.conf.set(name, str(BATCH_ROWS))
    return df


def freeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``batches`` as they come; memory freed since the one before goes back to the system.

    Workers are kept for later tasks, and would else hold the most they ever took.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


# Rows of one file that have ids of their own.
FILE_ROWS = 1 << 40


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows of a table read from files.

    Document ids may repeat or be null, so joins back to a document use this
    id.  It follows from the file's place among the sorted paths and the row's
    place in the file, so every scan of the same files gives the same ids,
    however the files are split over tasks.
    """
    place = df.metadataColumn("_metadata")
    paths = sorted(r[0] for r in df.select(place["file_path"]).distinct().collect())
    # As an Arrow table they need no Python worker on the executors.
    files = df.sparkSession.createDataFrame(pa.table({"__file": pa.array(range(len(paths)), pa.int64()),
                                                      "__path": pa.array(paths, pa.string())}))
    placed = df.select("*", place["file_path"].alias("__path"), place["row_index"].alias("__index"))
    return placed.join(F.broadcast(files), "__path").withColumn(
        name, F.col("__file") * FILE_ROWS + F.col("__index")).drop("__path", "__index", "__file")


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; a null id counts as empty text (0)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def text_chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into index ranges of at most ``limit`` characters (or one text)."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        if at > start and held + len(text) > limit:
            yield start, at
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


# Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored, narrow table if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


# Words of 64 bits in a filter of ids; it is sent to every executor.
FILTER_WORDS = 1 << 20


def may_hold(df: DataFrame, ids: DataFrame, name: str = "row_id") -> DataFrame:
    """``df`` with ``listed``: false only where ``ids`` surely lacks the row's id.

    Both have the id as ``name``.  One bit stands for each id's hash, so rows with
    large columns can skip a shuffled join with ``ids`` they take no part in.  The
    filter never exceeds ``FILTER_WORDS`` rows; with very many ids it lets more rows through.
    """
    bit = F.pmod(F.xxhash64(name), F.lit(64 * FILTER_WORDS))
    words = ids.select(bit.alias("__bit")).groupBy(F.expr("__bit div 64").alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(__bit % 64 AS INT))")).alias("__bits"))
    marked = df.withColumn("__bit", bit).withColumn("__word", F.expr("__bit div 64")).join(F.broadcast(words), "__word", "left")
    listed = F.expr("coalesce(shiftrightunsigned(__bits, CAST(__bit % 64 AS INT)) & 1L = 1L, false)")
    return marked.withColumn("listed", listed).drop("__bit", "__word", "__bits")
