"""Id list files: integers separated by any white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Separators of id list files: runs of spaces, tabs, carriage returns and newlines.
ID_SEPARATORS = r"[ \t\r\n]+"
# A token must be an optionally signed base-10 integer.
ID_TOKEN = r"^[+-]?[0-9]+$"


def parse_id_lists(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``(path, id)`` for each distinct id of each file.

    Empty pieces are dropped; any other token that is not a 64-bit integer
    fails the job, naming the token and its file.  A repeated id in a file,
    or a repeated upload of a path, gives one row.
    """
    tokens = files.select(F.col(path_col).alias("path"),
                          F.explode(F.split(F.col(content_col), ID_SEPARATORS)).alias("__token")) \
        .filter(F.col("__token") != "")
    value = F.col("__token").try_cast("long")
    good = F.col("__token").rlike(ID_TOKEN) & value.isNotNull()
    bad = F.raise_error(F.concat(F.lit("bad id token '"), F.col("__token"),
                                 F.lit("' in "), F.col("path"))).cast("long")
    return tokens.select("path", F.when(good, value).otherwise(bad).alias("id")).distinct()


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read id list files (one file or a folder of them) into ``(path, id)``."""
    files = spark.read.text(path, wholetext=True) \
        .select(F.input_file_name().alias("path"), F.col("value").alias("content"))
    return parse_id_lists(files)


def uploaded_id_lists(import_files: DataFrame, suffix: str | None = None) -> DataFrame:
    """Parse uploaded id lists (``kind = 'id_list'``), optionally only paths ending in ``suffix``."""
    files = import_files.filter(F.col("kind") == "id_list")
    if suffix is not None:
        files = files.filter(F.col("path").endswith(suffix))
    return parse_id_lists(files.select("path", "content"))


def read_filter_id_lists_job(spark: SparkSession, source: str) -> DataFrame:
    from ledgermend.sources.tables import read_table
    return uploaded_id_lists(read_table(spark, source, "import_file"))
