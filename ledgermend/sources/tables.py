"""Reading, validating, writing and snapshotting a set of tables.

A table set is a ``dict`` from table name to DataFrame.  On disk it is one
Parquet folder per table under a root folder; a snapshot adds a completion
marker written last, so a reader never mistakes a half-written copy for a
finished one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermend.session import path_exists

# Declared schemas of the accounting tables that a migration reads.
MONEY = "decimal(18,4)"
TABLE_SCHEMAS: dict[str, str] = {
    "res_currency": "id bigint, name string, decimal_places int, active boolean",
    "res_company": "id bigint, name string, currency_id bigint",
    "account_account": (
        "id bigint, code string, name string, root_id bigint, company_id bigint, "
        "account_type string"
    ),
    "account_journal": "id bigint, name string, code string, type string, company_id bigint",
    "account_move": (
        "id bigint, company_id bigint, journal_id bigint, move_type string, state string, "
        "date date, name string, ref string, sequence_prefix string, sequence_number bigint, "
        "partner_id bigint, write_date timestamp"
    ),
    "account_move_line": (
        "id bigint, move_id bigint, journal_id bigint, account_id bigint, "
        "account_root_id bigint, partner_id bigint, product_id bigint, name string, "
        f"display_type string, price_subtotal {MONEY}, amount_currency {MONEY}, "
        f"balance {MONEY}, debit {MONEY}, credit {MONEY}, amount_residual {MONEY}, "
        "date_maturity date, old_invoice_line_id bigint"
    ),
    "account_payment": (
        "id bigint, move_id bigint, payment_type string, partner_type string, "
        f"amount {MONEY}, payment_method_id bigint, payment_method_line_id bigint, "
        "partner_id bigint"
    ),
    "account_asset": (
        "id bigint, name string, profile_id bigint, company_id bigint, state string, "
        f"active boolean, date_start date, purchase_value {MONEY}, method_number int"
    ),
    "account_asset_line": (
        "id bigint, asset_id bigint, name string, type string, line_date date, "
        f"amount {MONEY}, move_id bigint, move_check boolean"
    ),
    "ir_model_data": (
        "id bigint, module string, name string, model string, res_id bigint, noupdate boolean"
    ),
    "ir_filters": (
        "id bigint, name string, model_id string, domain string, context string, "
        "sort string, user_id bigint, action_id bigint, active boolean, is_default boolean"
    ),
    "import_file": (
        "path string, kind string, mapping string, content string, uploaded_at timestamp"
    ),
}

MIGRATION_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Tables that single jobs read beside the set above.
TABLE_SCHEMAS |= {
    "account_payment_method": "id bigint, name string, code string, payment_type string",
    "account_payment_method_line": (
        "id bigint, name string, journal_id bigint, payment_method_id bigint, "
        "payment_provider_id bigint"
    ),
    "mail_template": (
        "id bigint, name string, body_html string, partner_to string, active boolean"
    ),
    "move_exclusion_file": "path string, content string, uploaded_at timestamp",
}

# Key of each table for change counts and drift reports.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    name: ("path",) if name == "import_file" else ("id",) for name in TABLE_SCHEMAS
}

COMPLETE_MARKER = "_COMPLETE"

# Whole ledgers are written after each step; this takes less room than Spark's default.
COMPRESSION = "zstd"


class SchemaMismatch(ValueError):
    """A table is missing, lacks a declared column or has one of another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of ``df``, failing on a missing or retyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{name}.{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, source: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table of a table set and validate it against its schema."""
    path = table_path(source, name)
    if not path_exists(spark, path):
        raise SchemaMismatch(f"table {name} is missing under {source}")
    df = spark.read.parquet(path)
    if schema is None and name in TABLE_SCHEMAS:
        schema = declared_schema(name)
    return check_schema(name, df, schema) if schema is not None else df


def read_tables(spark: SparkSession, source: str, names: Iterable[str] = MIGRATION_TABLES,
                schemas: Mapping[str, StructType] | None = None) -> dict[str, DataFrame]:
    """Load a table set, validating every table before returning any."""
    schemas = schemas or {}
    return {name: read_table(spark, source, name, schemas.get(name)) for name in names}


def row_counts(db: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, computed in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in db.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_snapshot(spark: SparkSession, source: str,
                  names: Iterable[str] = MIGRATION_TABLES) -> DataFrame:
    """Validate every table of a snapshot folder and report its row count."""
    return row_counts(read_tables(spark, source, names))


def write_tables(db: Mapping[str, DataFrame], target: str, mode: str = "errorifexists") -> None:
    """Write every table of ``db`` as a Parquet folder under ``target``."""
    for name, df in db.items():
        df.write.mode(mode).parquet(table_path(target, name))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Freeze an intermediate result: write it once and continue from the copy.

    Only worth it when the result is reused (several later updates read it);
    the copy also cuts the plan's lineage.
    """
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def write_marker(spark: SparkSession, folder: str, payload: Mapping[str, object]) -> None:
    """Write the completion marker of ``folder``; it must be the last write."""
    spark.createDataFrame([(json.dumps(dict(payload), sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(f"{folder}/{COMPLETE_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{COMPLETE_MARKER}")


def read_marker(spark: SparkSession, folder: str) -> dict:
    row = spark.read.text(f"{folder}/{COMPLETE_MARKER}").first()
    return json.loads(row["value"]) if row else {}


def snapshot_tables(spark: SparkSession, db: Mapping[str, DataFrame], root: str,
                    label: str) -> dict[str, DataFrame]:
    """Save ``db`` under ``root/label`` and return the tables re-read from there.

    An existing label is refused before anything is written.  The re-read
    tables carry no lineage of the input, so later steps start fresh.
    """
    folder = f"{root.rstrip('/')}/{label}"
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot label {label!r} already exists under {root}")
    write_tables(db, folder)
    write_marker(spark, folder, {"label": label, "tables": sorted(db)})
    return {name: spark.read.parquet(table_path(folder, name)) for name in db}


def publish_tables(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                   version: str) -> tuple[str, DataFrame]:
    """Publish ``db`` as a new version folder of ``target`` and read it back.

    Each publication goes to ``target/version=<version>``, a folder no reader
    uses yet; its marker is written last, so readers switch to a version
    only once it is whole.  Returns the folder and the read-back row counts.
    """
    folder = f"{target.rstrip('/')}/version={version}"
    if path_exists(spark, folder):
        raise FileExistsError(f"version {version!r} is already published under {target}")
    write_tables(db, folder)
    copies = {name: spark.read.parquet(table_path(folder, name)) for name in db}
    counts = row_counts(copies)
    written = {row["table_name"]: row["row_count"] for row in row_counts(db).collect()}
    found = {row["table_name"]: row["row_count"] for row in counts.collect()}
    if found != written:
        raise RuntimeError(f"version {version!r} reads back {found}, not {written}")
    write_marker(spark, folder, {"version": version, "tables": sorted(db)})
    return folder, counts
