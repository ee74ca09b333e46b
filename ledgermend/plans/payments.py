"""Payment methods after the upgrade: recoding, provider links and payment relinking.

Payments point at a method line, one per ``(journal, method)``.  After the
old direct-debit method is recoded, every payment is given the method line
of its entry's journal and its method; providers and journals are then
linked to the recoded method's lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.operators.joins import filter_by_related, one_row_per_key
from ledgermend.operators.mutate import MATCH, insert_ignore, update_where
from ledgermend.operators.sequence import create_records
from ledgermend.operators.sets import union_records
from ledgermend.operators.sizing import bounded_broadcast
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import materialize, read_tables, table_path

# Code of the old direct-debit method, and its new code and display name.
OLD_METHOD_CODE = "electronic"
NEW_METHOD_CODE = "payflux"
NEW_METHOD_LABEL = "Payflux"
# The provider behind that method.
PROVIDER_ID = 11
# Journals that receive the provider's inbound and outbound method lines.
PROVIDER_JOURNAL_PREFIX = "Receipts Payflux"


def recode_payment_methods(methods: DataFrame, old_code: str = OLD_METHOD_CODE,
                           new_code: str = NEW_METHOD_CODE, label: str = NEW_METHOD_LABEL) -> DataFrame:
    """Recode a method: new code, and a name of ``label (payment_type)``."""
    return update_where(methods, F.col("code") == old_code, {
        "code": F.lit(new_code),
        "name": F.concat(F.lit(f"{label} ("), F.col("payment_type"), F.lit(")")),
    })


def relink_payments(payments: DataFrame, moves: DataFrame, method_lines: DataFrame) -> DataFrame:
    """Give each payment the method line of its move's journal and its method.

    A payment with no such line (move missing, no journal, no line) keeps
    its old value.  Several lines for one pair resolve to the lowest id.
    """
    lines = one_row_per_key(method_lines, ["journal_id", "payment_method_id"], ["id"], order_by=["id"])
    lines = bounded_broadcast(lines.select("journal_id", "payment_method_id", F.col("id").alias("__line"),
                                           F.lit(True).alias(MATCH)))
    journals = moves.select(F.col("id").alias("__move"), F.col("journal_id"))
    joined = payments.join(journals, payments["move_id"] == journals["__move"], "left") \
        .join(lines, ["journal_id", "payment_method_id"], "left")
    return update_where(joined, F.col(MATCH), {"payment_method_line_id": F.col("__line")}) \
        .select(*payments.columns)


def attach_provider(method_lines: DataFrame, methods: DataFrame, code: str, provider_id: int) -> DataFrame:
    """Set ``payment_provider_id`` on the method lines of methods with ``code``."""
    coded = methods.filter(F.col("code") == code).select(F.col("id").alias("__m"), F.lit(True).alias("__hit"))
    joined = method_lines.join(coded, method_lines["payment_method_id"] == coded["__m"], "left")
    return update_where(joined, F.col("__hit"), {"payment_provider_id": F.lit(provider_id)}) \
        .select(*method_lines.columns)


def link_provider_journals(method_lines: DataFrame, journals: DataFrame, methods: DataFrame,
                           code: str = NEW_METHOD_CODE, prefix: str = PROVIDER_JOURNAL_PREFIX
                           ) -> DataFrame:
    """Add the ``code`` methods' lines (inbound and outbound) to journals named ``prefix...``.

    Existing ``(journal, method)`` lines are kept once; new ones get fresh ids.
    """
    targets = journals.filter(F.col("name").startswith(prefix)).select(F.col("id").alias("journal_id"))
    chosen = methods.filter(F.col("code") == code).select(F.col("id").alias("payment_method_id"))
    wanted = _pairs(targets, chosen)
    fresh = wanted.join(method_lines.select("journal_id", "payment_method_id"),
                        ["journal_id", "payment_method_id"], "left_anti")
    table, _ = create_records(method_lines, fresh, ["journal_id", "payment_method_id"])
    return insert_ignore(method_lines, table, ["journal_id", "payment_method_id"])


def _pairs(targets: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every target journal paired with each method of the code.

    The methods of one code are gathered into one array, so each journal row is
    expanded with ``explode`` rather than a cross join.
    """
    methods = chosen.agg(F.collect_list(F.col("payment_method_id").cast("long"))).scalar()
    return targets.select("journal_id", methods.alias("methods")).select(
        "journal_id", F.explode("methods").alias("payment_method_id")).dropna()


def provider_lines(method_lines: DataFrame, methods: DataFrame, code: str) -> DataFrame:
    """``(id)`` of the method lines whose method has ``code``."""
    return filter_by_related(method_lines, [("payment_method_id", methods, "id")], F.col("code") == code).select("id")


def journal_method_links(method_lines: DataFrame, methods: DataFrame, journals: DataFrame,
                         code: str = NEW_METHOD_CODE, prefix: str = PROVIDER_JOURNAL_PREFIX) -> DataFrame:
    """``(journal_id, method_line_id)``: which journals offer which method lines.

    Every line is offered by its own journal; journals named ``prefix...``
    also offer every line of the ``code`` methods, inbound and outbound.
    """
    own = method_lines.select("journal_id", F.col("id").alias("method_line_id")).dropna()
    targets = journals.filter(F.col("name").startswith(prefix)).select(F.col("id").alias("journal_id"))
    # One array of a single provider's lines, so that journals multiply by explode.
    offered = provider_lines(method_lines, methods, code).agg(F.collect_set("id")).scalar()
    added = targets.withColumn("__lines", offered).select(
        "journal_id", F.explode("__lines").alias("method_line_id"))
    return union_records(own, added, distinct=True)


def link_provider_methods(db: Mapping[str, DataFrame], provider_id: int, root: str) -> dict[str, DataFrame]:
    """Recode the methods, attach the provider to their lines and link its journals.

    Writes the three resulting tables under ``root`` and returns them re-read.
    """
    methods = recode_payment_methods(db["account_payment_method"])
    lines = attach_provider(db["account_payment_method_line"], methods, NEW_METHOD_CODE, provider_id)
    out = {"account_payment_method": methods, "account_payment_method_line": lines,
           "account_journal_method_line_rel": journal_method_links(lines, methods, db["account_journal"])}
    return {name: materialize(df, table_path(root, name)) for name, df in out.items()}


def describe_links(links: DataFrame, method_lines: DataFrame, methods: DataFrame) -> DataFrame:
    """Each journal link with its method's direction and name, and the line's provider."""
    lines = method_lines.select(F.col("id").alias("method_line_id"), "payment_method_id", "payment_provider_id")
    named = methods.select(F.col("id").alias("payment_method_id"), F.col("payment_type").alias("direction"),
                           F.col("name").alias("method_name"))
    return links.join(lines, "method_line_id").join(named, "payment_method_id", "left").select(
        "journal_id", "method_line_id", "direction", "method_name", "payment_provider_id")


def link_provider_method_lines_job(spark: SparkSession, source: str) -> DataFrame:
    """Link a snapshot's provider journals to its method lines and list the links."""
    names = ("account_payment_method", "account_payment_method_line", "account_journal")
    done = link_provider_methods(read_tables(spark, source, names), PROVIDER_ID, new_run_dir(spark, "provider-links"))
    return describe_links(done["account_journal_method_line_rel"], done["account_payment_method_line"],
                          done["account_payment_method"])
