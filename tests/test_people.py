"""User rights, channel membership and copies that must not reach anybody: small made-up tables."""

from __future__ import annotations

import pytest

from ledgermend.plans import channels, rights, sanitize


def test_groups_are_reached_through_circles_and_stay_apart_from_given_ones(spark, tmp_path):
    implied = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (7, 8), (None, 9)], "group_id long, implied_id long")
    held = spark.createDataFrame([(50, 1), (51, 8), (52, 7), (52, 8), (53, None), (50, 1)], "user_id long, group_id long")
    out = rights.grant_and_resolve(held, implied, {5: [3, 8], 2: [1]}, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [
        (50, 1, True), (50, 2, False), (50, 3, False), (50, 5, False),
        (51, 5, False), (51, 8, True),
        (52, 5, False), (52, 7, True), (52, 8, True)]
    granted = spark.read.parquet(f"{tmp_path}/res_groups_implied_rel.parquet")
    assert sorted(map(tuple, granted.dropna().collect())) == [(1, 2), (2, 3), (3, 1), (3, 5), (7, 8), (8, 5)]


def test_resolving_the_result_again_adds_no_group(spark, tmp_path):
    implied = spark.range(2, 40).selectExpr("id AS group_id", "id div 2 AS implied_id")
    held = spark.range(40).selectExpr("id AS user_id", "id AS group_id")
    reachable = rights.reachable_groups(implied, str(tmp_path))
    once = rights.effective_groups(held, reachable)
    again = rights.effective_groups(once.select("user_id", "group_id"), reachable)
    pairs = [sorted((r.user_id, r.group_id) for r in df.collect()) for df in (once, again)]
    assert pairs[0] == pairs[1]
    assert [g for u, g in pairs[0] if u == 37] == [1, 2, 4, 9, 18, 37]


def test_channels_gain_contacts_and_support_and_lose_nobody(spark):
    own = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None)], "id long, company_id long")
    partners = spark.createDataFrame([(100, 10, True), (101, 10, False), (102, 20, None), (103, None, True)],
                                     "id long, company_id long, active boolean")
    members = spark.createDataFrame([(1, 100), (1, 100), (3, 101), (9, 7), (9, None)], "channel_id long, partner_id long")
    once = channels.sync_company_channels(members, own, partners, [5])
    assert sorted(map(tuple, once.collect())) == [
        (1, 5, True), (1, 100, False), (2, 5, True), (2, 100, True), (3, 5, True), (3, 101, False),
        (4, 5, True), (9, 7, False)]
    assert channels.sync_company_channels(once, own, partners, [5]).filter("added").count() == 0


def policy(**more):
    return sanitize.SanitizePolicy(sensitive_channels=("Board", "HR"), stub_server_name="mail-copy", **more)


@pytest.fixture
def copy(spark):
    return {
        "mail_channel": spark.createDataFrame([(1, "board"), (2, "general"), (3, "team HR")], "id long, name string"),
        "mail_message": spark.createDataFrame([(10,), (11,), (12,), (13,), (14,)], "id long"),
        "mail_message_channel": spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, 2), (13, 1)],
                                                      "message_id long, channel_id long"),
        "ir_mail_server": spark.createDataFrame([(5, "smtp.example.invalid", False)],
                                                "id long, name string, smtp_debug boolean"),
        "ir_cron": spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, active boolean"),
        "ir_config_parameter": spark.createDataFrame(
            [("web.base.url", "https://prod.invalid"), ("theme", "dark")], "key string, value string"),
        "website": spark.createDataFrame([(1, "https://shop.invalid"), (2, None)], "id long, domain string"),
    }


def test_copy_keeps_harmless_messages_and_gets_a_stub(copy):
    rules = policy(stub_settings={"ir_mail_server": {"smtp_debug": True}}, parameters={"campaign.url": "off"})
    out = sanitize.sanitize_copy(copy, rules)
    assert sorted(r.id for r in out["mail_message"].collect()) == [11, 14]
    assert [tuple(r) for r in out["mail_message_channel"].collect()] == [(11, 2)]
    assert [(r.name, r.smtp_debug) for r in out["ir_mail_server"].collect()] == [("mail-copy", True)]
    assert {r.key: r.value for r in out["ir_config_parameter"].collect()} == {
        "web.base.url": "https://prod.invalid", "theme": "dark", "campaign.url": "off"}
    with pytest.raises(ValueError, match="no_such"):
        sanitize.sanitize_copy(copy, policy(stub_settings={"ir_mail_server": {"no_such": 1}}))


def test_live_contacts_lists_each_danger_once(copy):
    rules = policy(base_url="https://copy.invalid", website_domains={1: "https://one.copy.invalid", 3: "x"})
    found = {(r.table_name, r.record): (r.risk, r.detail) for r in sanitize.live_contacts(copy, rules).collect()}
    assert sorted(found) == [("ir_config_parameter", "web.base.url"), ("ir_cron", "1"), ("ir_mail_server", "5"),
                             ("mail_message", "10"), ("mail_message", "12"), ("mail_message", "13"), ("website", "1")]
    assert found["website", "1"] == ("reaches customers", "https://shop.invalid")
    safe = {**copy, **sanitize.sanitize_copy(copy, rules)}
    assert sanitize.live_contacts(safe, rules).collect() == []
