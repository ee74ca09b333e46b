"""Byte-pair tokens, draws that resemble a target, and repaired conversations, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgermend.llm import bytepairs, conversations, importance

# Made-up texts with blanks of many kinds, other scripts, broken words and a special token's name.
TEXTS = ["", " ", "It's  we'll\n\n  go ", "<|endoftext|> a <|endoftext|><|endoftext|>b", "\x1c\x85 x y", "été où ça",
         "漢字かな 한국어", "͸ԯԱ՘٣२", "😀👩‍👩‍👧", "\x00\x01\x7f", "a" * 5000, "-=" * 3000, "x" + " " * 999 + "y", "ﬁ ½ ²", None]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_str(bytepairs.read_byte_tokenizer())


def test_tokens_equal_the_library_and_decode_to_the_text(spark, saved, reference):
    docs = saved([(i, text, "own") for i, text in enumerate(TEXTS)] * 2, "doc_id long, text string, token_ids string")
    rows = bytepairs.decode_tokens(bytepairs.encode_texts(docs)).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == (row.text or "") == reference.decode(ids, skip_special_tokens=False)
    assert bytepairs.encode_texts(docs.limit(0)).collect() == []


def test_tokens_of_random_texts(reference):
    coder = bytepairs.byte_pairs(bytepairs.read_byte_tokenizer())
    draw = random.Random(5)
    parts = ["a", "er", "th", "ing", " ", "  ", "\n", "'s", "'", "1", "é", "中", "--", "_", "A", "\t", "\x1c", "xq"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
    for start in range(0, 0x30000, 64):  # every character between letters, digits and signs
        text = "".join(f"a{chr(c)}1{chr(c)}! " for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_decoding_broken_and_unknown_ids(spark, saved, reference):
    rows = [(1, [50256, 222, 72]), (2, None), (3, []), (4, [10 ** 6, 71, -5, None])]
    found = {r.n: r.decoded for r in bytepairs.decode_tokens(saved(rows, "n long, token_ids array<int>")).collect()}
    assert found[1] == reference.decode([50256, 222, 72], skip_special_tokens=False)
    assert (found[2], found[3], found[4]) == ("", "", "h")


def plain_draw(docs, target, percent, longest, min_words):
    """The draw by its definition, with every feature as text."""
    def features(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), None, words])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("percent,longest,partitions", [(10, 1, 8), (60, 2, 3), (100, 1, 40)])
def test_draw_equals_its_definition(spark, saved, percent, longest, partitions):
    draw = random.Random(percent)
    words = ["tax", "Été", "rent", "x1", "中文", "lamp-post", "it's", "ROOF"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(12)))) for i in range(700)] + [(900, None), (901, ""), (-4, "tax " * 9000)]
    target = ["rent the roof", None, "rent Été"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = importance.draw_like_target(saved([(*d, 7) for d in docs], "doc_id long, text string, rank int", 9),
                                          saved([(t,) for t in target], "text string"), percent, longest, 4).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got)) == plain_draw(docs, target, percent, longest, 4)


def test_draw_with_repeated_null_and_no_rows(spark, saved):
    docs = saved([(1, "a b c")] * 5 + [(None, "a b c")] * 5, "doc_id long, text string")
    target = saved([("a",)], "text string")
    ranks = [r.rank for r in importance.draw_like_target(docs, target, 50, min_words=3).collect()]
    assert sorted(filter(None, ranks)) == [1, 2, 3, 4, 5]
    assert importance.draw_like_target(docs.limit(0), target.limit(0)).collect() == []


def plain_repair(turns):
    """The least (cost, letters) over every list of edits with up to three insertions in a row."""
    seen, choices = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        bad = not shown or (role, text) in seen
        extra = 0 if bad or shown[-1] in ".!?" else 5
        seen.add((role, text))
        choices.append([("D", "", 2)] + ([] if bad else [("K", role[:1] or "?", extra), ("R", "u", extra + 1), ("R", "a", extra + 1)]))
    inserted = [("I" * n, "".join(roles), 5 * n) for n in range(4) for roles in itertools.product("ua", repeat=n)]
    steps = [inserted] + [part for choice in choices for part in (choice, inserted)]
    ways = {("", "", 0)}
    for step in steps:
        ways = {(e + x, r + y, c + z) for e, r, c in ways for x, y, z in step if c + z <= 2 * len(turns)}
    return min((c, e) for e, r, c in ways if re.fullmatch("(s?(ua)+)?", r))


def test_repair_costs_the_least():
    draw = random.Random(3)
    for _ in range(250):
        turns = [(draw.choice(["user", "assistant", "system", " "]), draw.choice(["Hi.", "So?", "and", " ", "One. ", "Two!"]))
                 for _ in range(draw.randrange(6))]
        cost, edits = conversations.cheapest_edits(turns, conversations.find_faults(turns))
        assert (cost, edits) == plain_repair(turns), turns
        roles = "".join(role[0] for role, _ in conversations.apply_edits(turns, edits))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_repair_of_odd_conversations(spark, saved):
    # Made-up chat turns.
    rows = [(1, 3, "user", "Hello."), (1, 1, "system", "Be kind."), (1, 9, "assistant", "Yes."), (1, 9, "assistant", "Yes."),
            (2, None, None, None), (3, 5, "user", "Well?"), (3, 6, "user", "Well, then"), (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    turns = saved([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in conversations.repair_conversations(turns, saved([(1,), (4,), (4,)], "conv_id long")).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    one = found[1]
    assert (one.gaps, one.duplicate, one.illegal, one.cost, one.audit) == (6, 1, 1, 2, "KKKD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Yes.")]
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(found[3])[1:8] == (0, 0, 0, 1, 1, 4, "DD")
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None].audit == "KK"
    assert conversations.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversation():
    turns = [("user" if n % 2 else "assistant", f"Turn {n}.") for n in range(1, 20_001)]
    assert conversations.cheapest_edits(turns, conversations.find_faults(turns)) == (0, "K" * 20_000)
