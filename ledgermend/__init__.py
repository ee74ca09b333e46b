"""ledgermend: migrate, repair and audit relational business data with Spark.

The library holds composable DataFrame operators (``operators``), column
functions (``functions``), table sources and sinks (``sources``), multi-table
data-fix jobs (``plans``) and a streaming ingest (``streaming``).  Every
operator is pure: DataFrames in, a new DataFrame out.
"""

__version__ = "0.1.0"
