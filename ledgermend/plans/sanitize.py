"""Making a production copy inert, and pruning channel memberships.

``sanitize_copy`` purges the messages of sensitive channels, replaces every
mail server (outgoing and fetching) by one local stub, disables scheduled
jobs and overrides URLs and website domains.  It masks no personal data.
``live_contacts`` lists what a copy still holds of all that.

``prune_memberships`` removes, for chosen channels, members and channel
followers whose partner is archived or has a user in a given group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.joins import delete_matching, filter_by_related
from ledgermend.operators.mutate import update_where, upsert
from ledgermend.operators.select import pattern_test, scope_active
from ledgermend.operators.sequence import create_records
from ledgermend.operators.sets import union_records


# Setting that holds the address a copy answers under.
BASE_URL_KEY = "web.base.url"
SERVER_TABLES = ("ir_mail_server", "fetchmail_server")


@dataclass(frozen=True)
class SanitizePolicy:
    """What to neutralise in a copy."""

    # Channel name patterns whose messages are purged (case-insensitive, anywhere in the name).
    sensitive_channels: tuple[str, ...]
    stub_server_name: str
    # Further columns of the stub, per server table (such as ``{"ir_mail_server": {"smtp_debug": True}}``).
    stub_settings: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    base_url: str | None = None
    website_domains: Mapping[int, str] = field(default_factory=dict)
    parameters: Mapping[str, str] = field(default_factory=dict)

    def all_parameters(self) -> dict[str, str]:
        urls = {} if self.base_url is None else {BASE_URL_KEY: self.base_url}
        return {**self.parameters, **urls}


def sensitive_messages(messages: DataFrame, message_channels: DataFrame, channels: DataFrame,
                       patterns: Sequence[str]) -> DataFrame:
    """Messages posted in any channel whose name matches one of ``patterns``."""
    hit = None
    for p in patterns:
        test = pattern_test("name", p, case_sensitive=False)
        hit = test if hit is None else (hit | test)
    return filter_by_related(messages, [("id", message_channels, "message_id"),
                                        ("channel_id", channels, "id")], hit)


def _stub(servers: DataFrame, name: str, settings: Mapping[str, object]) -> DataFrame:
    unknown = set(settings) - set(servers.columns)
    if unknown:
        raise ValueError(f"mail servers have no columns {sorted(unknown)}")
    stub = servers.sparkSession.range(1).select(
        F.lit(name).alias("name"), *[F.lit(value).alias(column) for column, value in settings.items()])
    table, _ = create_records(servers.limit(0), stub, ["name"])
    return table


def sanitize_copy(db: Mapping[str, DataFrame], policy: SanitizePolicy) -> dict[str, DataFrame]:
    """Return the sanitized versions of the tables the policy touches (those present in ``db``)."""
    out: dict[str, DataFrame] = {}
    if {"mail_message", "mail_message_channel", "mail_channel"} <= set(db):
        purge = sensitive_messages(db["mail_message"], db["mail_message_channel"], db["mail_channel"],
                                   policy.sensitive_channels).select("id")
        out["mail_message"] = delete_matching(db["mail_message"], purge, ["id"])
        out["mail_message_channel"] = delete_matching(db["mail_message_channel"], purge,
                                                      {"message_id": "id"})
    for servers in SERVER_TABLES:
        if servers in db:
            out[servers] = _stub(db[servers], policy.stub_server_name, policy.stub_settings.get(servers, {}))
    if "ir_cron" in db:
        out["ir_cron"] = update_where(db["ir_cron"], None, {"active": False})
    params = policy.all_parameters()
    if params and "ir_config_parameter" in db:
        spark = db["ir_config_parameter"].sparkSession
        rows = spark.createDataFrame(list(params.items()), "key string, value string")
        out["ir_config_parameter"] = upsert(db["ir_config_parameter"], rows, ["key"])
    if policy.website_domains and "website" in db:
        spark = db["website"].sparkSession
        domains = spark.createDataFrame(list(policy.website_domains.items()), "id long, domain string")
        out["website"] = upsert(db["website"], domains, ["id"]).join(
            db["website"].select("id"), "id", "left_semi")
    return out


def _finding(rows: DataFrame, risk: str, table: str, record: str, detail: str | Column) -> DataFrame:
    detail = F.col(detail) if isinstance(detail, str) else detail
    return rows.select(F.lit(risk).alias("risk"), F.lit(table).alias("table_name"),
                       F.col(record).cast("string").alias("record"), detail.cast("string").alias("detail"))


def _differing(rows: DataFrame, key: str, value: str, wanted: Mapping[object, str]) -> DataFrame:
    """Rows whose ``value`` is not the one that ``wanted`` gives for their ``key``."""
    target = F.coalesce(*[F.when(F.col(key) == k, F.lit(v)) for k, v in wanted.items()], F.lit(None))
    return rows.filter(target.isNotNull() & ~F.col(value).eqNullSafe(target))


def live_contacts(db: Mapping[str, DataFrame], policy: SanitizePolicy) -> DataFrame:
    """Everything in a copy that could reach customers, run by itself or expose messages.

    One row ``(risk, table_name, record, detail)`` per finding over the tables
    present in ``db``: messages of sensitive channels, mail servers besides
    the stub, active scheduled jobs, and settings and website domains that
    differ from the policy's.  A copy sanitized by the same policy gives none.
    """
    found = []
    if {"mail_message", "mail_message_channel", "mail_channel"} <= set(db):
        exposed = sensitive_messages(db["mail_message"], db["mail_message_channel"], db["mail_channel"],
                                     policy.sensitive_channels)
        found.append(_finding(exposed, "exposes messages", "mail_message", "id", F.lit("in a sensitive channel")))
    for servers in SERVER_TABLES:
        if servers in db:
            real = db[servers].filter(~F.col("name").eqNullSafe(policy.stub_server_name))
            found.append(_finding(real, "reaches customers", servers, "id", "name"))
    if "ir_cron" in db:
        found.append(_finding(scope_active(db["ir_cron"]), "runs by itself", "ir_cron", "id", F.lit("active")))
    settings = policy.all_parameters()
    if settings and "ir_config_parameter" in db:
        live = _differing(db["ir_config_parameter"], "key", "value", settings)
        found.append(_finding(live, "reaches customers", "ir_config_parameter", "key", "value"))
    if policy.website_domains and "website" in db:
        live = _differing(db["website"], "id", "domain", policy.website_domains)
        found.append(_finding(live, "reaches customers", "website", "id", "domain"))
    return union_records(*found)


def prune_memberships(members: DataFrame, followers: DataFrame, partners: DataFrame,
                      users: DataFrame, user_groups: DataFrame, channels: DataFrame, group_id: int,
                      channel_model: str = "mail.channel") -> tuple[DataFrame, DataFrame]:
    """Remove members and channel followers of ``channels`` whose partner is archived or internal.

    A partner is pruned when it is archived (NULL counts as archived) or
    when any of its users belongs to ``group_id``.  Followers are pruned
    only on records of ``channel_model``.  Returns ``(members, followers)``.
    """
    archived = partners.filter(~F.coalesce(F.col("active"), F.lit(False))).select("id")
    internal = filter_by_related(users, [("id", user_groups, "user_id")],
                                 F.col("group_id") == group_id).select(F.col("partner_id").alias("id"))
    pruned = union_records(archived, internal.dropna(), distinct=True)
    chosen = channels.select(F.col(channels.columns[0]).alias("id")).dropna().distinct()
    doomed_members = members.join(chosen.withColumnRenamed("id", "channel_id"), "channel_id", "left_semi") \
        .join(pruned.withColumnRenamed("id", "partner_id"), "partner_id", "left_semi").select("channel_id", "partner_id").distinct()
    doomed_followers = followers.filter(F.col("res_model") == channel_model) \
        .join(chosen.withColumnRenamed("id", "res_id"), "res_id", "left_semi") \
        .join(pruned.withColumnRenamed("id", "partner_id"), "partner_id", "left_semi").select("res_model", "res_id", "partner_id").distinct()
    return (delete_matching(members, doomed_members, ["channel_id", "partner_id"]),
            delete_matching(followers, doomed_followers, ["res_model", "res_id", "partner_id"]))
