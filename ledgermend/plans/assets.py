"""Moving fixed-asset depreciation entries into their own journal.

Scope: ``entry`` moves that at least one asset line points to.  Entries on
or before the lock date are renumbered per month (gapless, ordered by date,
old reference and id); later ones continue after the highest number already
used for their month prefix.  Every scope move is relabelled
``"<asset name> - <line name>"`` from the asset line with the lowest id,
and moves into the new journal when it sat in one of the folded journals
(otherwise its journal is cleared).  Journal items keep a journal outside
the folded ones.

Numbering reads the reference *before* relabelling, so both are computed
from the input moves and applied in one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.money import MONEY
from ledgermend.functions.text import format_label, month_prefix, numbered_name
from ledgermend.operators.aggregate import group_by_period
from ledgermend.operators.select import filter_records
from ledgermend.operators.sequence import number_within_groups
from ledgermend.operators.sets import unique_rows
from ledgermend.plans.accounts import number_ranges
from ledgermend.session import new_run_dir
from ledgermend.sources.tables import read_table, table_path

# The depreciation journal the entries move into.
ASSET_JOURNAL_NAME = "Amortissements"
ASSET_JOURNAL_CODE = "AMOR"
ASSET_JOURNAL_TYPE = "general"
# Journals whose depreciation entries fold into the new journal.
FOLDED_JOURNALS = (2, 3)
# Last locked day: entries up to it are renumbered, later ones continued.
LOCK_DATE = dt.date(2025, 8, 31)

MOVE_COLUMNS = (
    "id", "company_id", "journal_id", "move_type", "state", "date", "name", "ref",
    "sequence_prefix", "sequence_number", "partner_id", "write_date",
)


def scope_moves(moves: DataFrame, asset_lines: DataFrame) -> DataFrame:
    """``entry`` moves that an asset line points to."""
    pointed = asset_lines.select(F.col("move_id").alias("__mid")).dropna()
    return moves.filter(F.col("move_type") == "entry") \
        .join(pointed, moves["id"] == pointed["__mid"], "left_semi")


def _is_locked(lock_date: dt.date) -> Column:
    return F.col("date") <= F.lit(lock_date)


def renumber_locked_moves(scope: DataFrame, lock_date: dt.date = LOCK_DATE,
                          code: str = ASSET_JOURNAL_CODE) -> DataFrame:
    """Gapless numbers per calendar month for locked scope moves.

    Order inside a month: date, ``coalesce(ref, '')`` (binary), id.  Returns
    ``move_id, name, sequence_prefix, sequence_number``.
    """
    locked = scope.filter(_is_locked(lock_date)).select(
        "id", "date", F.coalesce(F.col("ref"), F.lit("")).alias("__ref"),
        F.trunc(F.col("date"), "month").alias("__month"))
    numbered = number_within_groups(locked, ["__month"], ["date", "__ref", "id"], "__n")
    prefix = month_prefix(code, F.col("date"))
    return numbered.select(
        F.col("id").alias("move_id"), numbered_name(prefix, F.col("__n")).alias("name"),
        prefix.alias("sequence_prefix"), F.col("__n").alias("sequence_number"))


def continue_open_sequences(scope: DataFrame, moves: DataFrame, lock_date: dt.date = LOCK_DATE,
                            code: str = ASSET_JOURNAL_CODE) -> DataFrame:
    """Number open scope moves after the highest number used by other moves of their prefix.

    Per ``CODE/yyyy/MM/`` prefix, counting starts after the highest
    ``sequence_number`` of non-scope moves with that prefix (0 if none) and
    goes on without gaps, ordered by date then id.
    """
    open_moves = scope.filter(~_is_locked(lock_date)).select(
        "id", "date", month_prefix(code, F.col("date")).alias("sequence_prefix"))
    others = moves.join(scope.select(F.col("id").alias("__sid")),
                        moves["id"] == F.col("__sid"), "left_anti")
    used = others.filter(F.col("sequence_prefix").isNotNull()).groupBy("sequence_prefix") \
        .agg(F.max("sequence_number").alias("__used"))
    numbered = number_within_groups(open_moves, ["sequence_prefix"], ["date", "id"], "__n")
    joined = numbered.join(used, "sequence_prefix", "left")
    number = (F.coalesce(F.col("__used"), F.lit(0)) + F.col("__n")).cast("long")
    return joined.select(
        F.col("id").alias("move_id"), numbered_name(F.col("sequence_prefix"), number).alias("name"),
        "sequence_prefix", number.alias("sequence_number"))


def scope_numbers(scope: DataFrame, moves: DataFrame, lock_date: dt.date = LOCK_DATE,
                  code: str = ASSET_JOURNAL_CODE) -> DataFrame:
    """Numbers of every scope move in one numbering pass.

    Locked and open moves are numbered side by side, grouped by (locked,
    month prefix): locked ones ordered by date, old reference and id from 1,
    open ones by date and id after the highest number other moves used for
    their prefix.  Same result as ``renumber_locked_moves`` together with
    ``continue_open_sequences``, with one range partitioning of the scope.
    """
    locked = _is_locked(lock_date)
    keyed = scope.select(
        "id", "date", locked.alias("__locked"),
        F.when(locked, F.coalesce(F.col("ref"), F.lit(""))).otherwise(F.lit("")).alias("__ref"),
        month_prefix(code, F.col("date")).alias("sequence_prefix"))
    numbered = number_within_groups(keyed, ["__locked", "sequence_prefix"], ["date", "__ref", "id"], "__n")
    others = moves.join(scope.select(F.col("id").alias("__sid")), moves["id"] == F.col("__sid"), "left_anti")
    used = others.filter(F.col("sequence_prefix").isNotNull()).groupBy("sequence_prefix") \
        .agg(F.max("sequence_number").alias("__used"))
    joined = numbered.join(used, "sequence_prefix", "left")
    number = F.when(F.col("__locked"), F.col("__n")) \
        .otherwise(F.coalesce(F.col("__used"), F.lit(0)) + F.col("__n")).cast("long")
    return joined.select(
        F.col("id").alias("move_id"), numbered_name(F.col("sequence_prefix"), number).alias("name"),
        "sequence_prefix", number.alias("sequence_number"))


def asset_move_labels(scope: DataFrame, asset_lines: DataFrame, assets: DataFrame) -> DataFrame:
    """``"<asset name> - <line name>"`` from the lowest-id asset line of each scope move.

    NULL when the asset is missing or either name is NULL.
    """
    first = asset_lines.filter(F.col("move_id").isNotNull()) \
        .groupBy("move_id").agg(F.min("id").alias("__line"))
    line = asset_lines.select(F.col("id").alias("__line"), "asset_id",
                              F.col("name").alias("__line_name"))
    asset = assets.select(F.col("id").alias("asset_id"), F.col("name").alias("__asset_name"))
    labels = first.join(line, "__line").join(asset, "asset_id", "left").select(
        "move_id", format_label(F.col("__asset_name"), " - ", F.col("__line_name")).alias("ref"))
    return scope.select(F.col("id").alias("move_id")).join(labels, "move_id", "left")


def new_journal_id(journals: DataFrame) -> Column:
    """Highest existing journal id plus one, as a scalar subquery."""
    return journals.select((F.max("id") + 1).cast("long")).scalar()


def asset_journal_row(journals: DataFrame) -> DataFrame:
    """The new depreciation journal as a one-row table in the journal schema."""
    company = journals.select(F.min("company_id")).scalar()
    return journals.limit(1).select(
        new_journal_id(journals).alias("id"), F.lit(ASSET_JOURNAL_NAME).alias("name"),
        F.lit(ASSET_JOURNAL_CODE).alias("code"), F.lit(ASSET_JOURNAL_TYPE).alias("type"),
        company.alias("company_id"))


def with_asset_journal(journals: DataFrame) -> DataFrame:
    """The journals with the new depreciation journal added."""
    return journals.unionByName(asset_journal_row(journals))


def _journal_after_move(journal: Column, new_journal: Column) -> Column:
    return F.when(journal.isin(*FOLDED_JOURNALS) | (journal == new_journal), new_journal)


def rehome_asset_entries(moves: DataFrame, asset_lines: DataFrame, assets: DataFrame,
                         journals: DataFrame, lock_date: dt.date = LOCK_DATE) -> DataFrame:
    """Every move; depreciation entries get the new journal, numbers and labels."""
    scope = scope_moves(moves, asset_lines)
    numbers = scope_numbers(scope, moves, lock_date)
    labels = asset_move_labels(scope, asset_lines, assets)
    changes = numbers.join(labels, "move_id", "full_outer").select(
        "move_id", F.col("name").alias("__name"), F.col("sequence_prefix").alias("__prefix"),
        F.col("sequence_number").alias("__number"), F.col("ref").alias("__ref"),
        F.lit(True).alias("__scope"))
    joined = moves.join(changes, moves["id"] == changes["move_id"], "left")
    new_journal = new_journal_id(journals)
    in_scope = F.col("__scope").isNotNull()
    replaced = {
        "journal_id": _journal_after_move(F.col("journal_id"), new_journal),
        "name": F.col("__name"), "ref": F.col("__ref"),
        "sequence_prefix": F.col("__prefix"), "sequence_number": F.col("__number"),
    }
    types = dict(moves.dtypes)
    return joined.select(*[
        F.when(in_scope, replaced[c].cast(types[c])).otherwise(moves[c]).alias(c)
        if c in replaced else moves[c] for c in moves.columns])


def rehome_asset_entry_lines(lines: DataFrame, moves: DataFrame, asset_lines: DataFrame,
                             journals: DataFrame) -> DataFrame:
    """Journal items of depreciation entries follow the new journal from a folded one.

    Any other journal, NULL included, is kept; repeated rows read as one line.
    """
    scope = scope_moves(moves, asset_lines).select(F.col("id").alias("__mid"), F.lit(True).alias("__scope"))
    unique = unique_rows(lines, ["move_id"])
    joined = unique.join(scope, unique["move_id"] == scope["__mid"], "left")
    new_journal = new_journal_id(journals)
    folded = F.col("__scope").isNotNull() & (
        F.col("journal_id").isin(*FOLDED_JOURNALS) | (F.col("journal_id") == new_journal))
    return joined.select(*[
        F.when(folded, new_journal).otherwise(F.col(c)).alias(c) if c == "journal_id" else F.col(c)
        for c in lines.columns])


def point_profiles(assets: DataFrame, journals: DataFrame) -> DataFrame:
    """Asset profiles (one per profile id in use), all pointing at the new journal."""
    return assets.select(F.col("profile_id").alias("id")).dropna().distinct() \
        .withColumn("journal_id", new_journal_id(journals))


def locked_moves_by_month(moves: DataFrame, asset_lines: DataFrame,
                          lock_date: dt.date = LOCK_DATE) -> DataFrame:
    """Locked depreciation entries per calendar month, with the bounds selecting each month."""
    locked = scope_moves(moves, asset_lines).filter(_is_locked(lock_date))
    return group_by_period(locked, "date", "month", count_col="moves", distinct_col="id")


def asset_values(assets: DataFrame, asset_lines: DataFrame, year_end: dt.date = LOCK_DATE) -> DataFrame:
    """Each asset's book value over the fiscal year that ends on ``year_end``.

    Covers running and closed assets bought by then, archived ones too.
    ``opening_value`` plus ``additions`` less ``depreciation`` gives
    ``closing_value``; ``unposted`` is depreciation due but never posted.
    """
    year_start = F.add_months(F.date_add(F.lit(year_end), 1), -12)
    posted = F.coalesce("move_check", F.lit(False))
    due = filter_records(asset_lines, [("type", "=", "depreciate"), ("line_date", "<=", year_end)])

    def total(where: Column) -> Column:
        return F.sum(F.when(where, F.col("amount")))

    sums = due.groupBy(F.col("asset_id").alias("id")).agg(
        total(posted & (F.col("line_date") < year_start)).alias("__earlier"),
        total(posted & (F.col("line_date") >= year_start)).alias("depreciation"), total(~posted).alias("unposted"))
    held = filter_records(assets, [("state", "in", ("open", "close")), ("date_start", "<=", year_end)])
    value = held.join(sums, "id", "left").fillna(0, ["purchase_value", "__earlier", "depreciation", "unposted"]) \
        .withColumn("additions", F.when(F.col("date_start") >= year_start, F.col("purchase_value")).otherwise(0)) \
        .withColumn("opening_value", F.col("purchase_value") - F.col("additions") - F.col("__earlier")) \
        .withColumn("closing_value", F.col("opening_value") + F.col("additions") - F.col("depreciation"))
    amounts = ("opening_value", "additions", "depreciation", "closing_value", "unposted")
    return value.select(F.col("id").alias("asset_id"), "name", "profile_id", *[F.col(c).cast(MONEY).alias(c) for c in amounts])


# Jobs over a snapshot folder -------------------------------------------------

def _asset_tables(spark: SparkSession, source: str):
    return (read_table(spark, source, "account_move"), read_table(spark, source, "account_asset_line"),
            read_table(spark, source, "account_asset"), read_table(spark, source, "account_journal"))


def renumber_locked_asset_moves_job(spark: SparkSession, source: str) -> DataFrame:
    moves, asset_lines, _, _ = _asset_tables(spark, source)
    return renumber_locked_moves(scope_moves(moves, asset_lines))


def continue_open_asset_sequences_job(spark: SparkSession, source: str) -> DataFrame:
    moves, asset_lines, _, _ = _asset_tables(spark, source)
    return continue_open_sequences(scope_moves(moves, asset_lines), moves)


def asset_move_labels_job(spark: SparkSession, source: str) -> DataFrame:
    moves, asset_lines, assets, _ = _asset_tables(spark, source)
    return asset_move_labels(scope_moves(moves, asset_lines), asset_lines, assets)


def locked_asset_moves_by_month_job(spark: SparkSession, source: str) -> DataFrame:
    moves, asset_lines, _, _ = _asset_tables(spark, source)
    return locked_moves_by_month(moves, asset_lines)


def rehome_asset_entry_lines_job(spark: SparkSession, source: str) -> DataFrame:
    moves, asset_lines, _, journals = _asset_tables(spark, source)
    return rehome_asset_entry_lines(read_table(spark, source, "account_move_line"), moves,
                                    asset_lines, journals)


def rehome_tables(moves: DataFrame, lines: DataFrame, asset_lines: DataFrame, assets: DataFrame,
                  journals: DataFrame) -> dict[str, DataFrame]:
    """All tables the journal move touches: moves, lines, journals and asset profiles."""
    return {
        "account_move": rehome_asset_entries(moves, asset_lines, assets, journals),
        "account_move_line": rehome_asset_entry_lines(lines, moves, asset_lines, journals),
        "account_journal": with_asset_journal(journals),
        "account_asset_profile": point_profiles(assets, journals),
    }


def rehome_asset_entries_job(spark: SparkSession, source: str) -> DataFrame:
    """Move depreciation entries into the new journal; write every touched table.

    The journal, profile, line and move tables are written to a new folder
    under the shared work root; the moves are returned re-read from there.
    """
    moves, asset_lines, assets, journals = _asset_tables(spark, source)
    lines = read_table(spark, source, "account_move_line")
    target = new_run_dir(spark, "rehome-assets")
    for name, df in rehome_tables(moves, lines, asset_lines, assets, journals).items():
        df.write.mode("errorifexists").parquet(table_path(target, name))
    return spark.read.parquet(table_path(target, "account_move"))


def asset_value_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Book values of a snapshot's assets over the locked fiscal year."""
    return asset_values(read_table(spark, source, "account_asset"), read_table(spark, source, "account_asset_line"))


def sequence_gap_audit_after_rehome_job(spark: SparkSession, source: str) -> DataFrame:
    """Continuity of the asset journal's numbers, per prefix, once the entries have moved.

    Every entry with such a prefix counts, whatever its journal and state:
    the new numbers go on where older ones stopped.
    """
    moves, asset_lines, assets, journals = _asset_tables(spark, source)
    moved = rehome_asset_entries(moves, asset_lines, assets, journals)
    return number_ranges(moved.filter(F.col("sequence_prefix").startswith(f"{ASSET_JOURNAL_CODE}/")),
                         ["sequence_prefix"])
