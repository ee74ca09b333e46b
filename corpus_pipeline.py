"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, as Parquet.  All but the last return
the columns of the documents table, and any of them can be run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm import language, leakage, lines, packing, similar
from ledgermend.llm.common import small_side, store, with_row_id
from ledgermend.llm.queries import table

# A document goes if its language is no more certain than this; chance alone gives a quarter.
MIN_LANGUAGE_SCORE = 0.4


def without_rows(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose place is listed in ``removed (row_id)``."""
    rows = small_side(store(removed.select(F.col("row_id").alias("__row")).distinct(), "removed-rows"))
    return with_row_id(docs, "__row").join(rows, "__row", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels know.

    Where no label gives anything to learn from, every document with a letter stays.
    """
    model = language.train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify_languages(with_row_id(docs.select("text")), model)
    return without_rows(docs, judged.where((F.col("lang_pred") == language.UNDETERMINED)
                                           | (F.col("score") < MIN_LANGUAGE_SCORE)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep each line where it stands first; documents left without any text go."""
    own = {name: f"__own_{name}" for name in ("n_lines", "n_removed") if name in docs.columns}
    cleaned = lines.remove_repeated_lines(docs.withColumnsRenamed(own))
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    kept = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*[F.col(own.get(name, name)).alias(name) for name in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each group of equal and nearly equal ones."""
    return without_rows(docs, similar.similar_documents(docs).where("row_id != first_row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_rows(docs, leakage.benchmark_overlaps(docs, table(spark, source, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Place every remaining document in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of ``source``, each stored before the next."""
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source), f"corpus-{name}")
    return docs
