"""Continuous ingest of bank statement uploads with Structured Streaming.

Upload rows arrive as Parquet files in a folder.  Each path is imported
once, by its first upload: the state store remembers the paths (sharded
across executors), so a re-upload, even much later, adds nothing, and of
several uploads that arrive together the earliest counts, as in a batch
import.  Parsed lines are appended to a Parquet table by the file
sink, which together with the checkpoint gives exactly-once output: a
stopped query restarted from its checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgermend.session import new_run_dir
from ledgermend.sources.bank_statements import parse_statements
from ledgermend.sources.tables import declared_schema


# State of seen paths lives in RocksDB (off the JVM heap, spilled to disk), so
# it can grow with the number of uploads.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Switch the session to the RocksDB state store unless another was chosen."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB_STATE)


def first_upload(key: tuple[str], uploads: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest of a new path's uploads; nothing for a path that came before."""
    order = ["uploaded_at", "content"]
    best = None
    for some in uploads:
        some = some if best is None else pd.concat([best, some])
        best = some.sort_values(order).head(1)
    if not state.exists:
        state.update((True,))
        yield best


def statement_stream(spark: SparkSession, uploads: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Streaming statement lines from upload files under ``uploads`` (a folder or glob)."""
    reader = spark.readStream.schema(declared_schema("import_file"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(uploads).filter(F.col("kind") == "bank_statement") \
        .select("path", "mapping", "content", "uploaded_at")
    first = files.groupBy("path").applyInPandasWithState(
        first_upload, files.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    return parse_statements(first)


def start_statement_ingest(spark: SparkSession, uploads: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Start appending statement lines to the Parquet ``table``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running and picks up new uploads as they land.
    """
    use_rocksdb_state(spark)
    writer = statement_stream(spark, uploads, max_files_per_trigger).writeStream \
        .format("parquet").outputMode("append") \
        .option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_statements(spark: SparkSession, uploads: str, table: str, checkpoint: str) -> DataFrame:
    """Bring ``table`` up to date with every upload so far and return its rows."""
    query = start_statement_ingest(spark, uploads, table, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(table)


def statement_stream_ingest_job(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the uploads of a snapshot as a stream into a new statement table."""
    run = new_run_dir(spark, "statement-stream")
    return ingest_statements(spark, f"{source.rstrip('/')}/import_file*.parquet",
                             f"{run}/statement_line", f"{run}/checkpoint")
