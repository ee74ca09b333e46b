"""Document operators against brute-force versions, on made-up texts with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermend.llm import attention, common, language, leakage, lines, packing, passages, scoring, similar, tokens
from ledgermend.llm.common import with_row_id
from ledgermend.llm.components import connected_components

DOC = "doc_id long, text string, lang string, row_id string, digest int"


def words(draw, n):
    return " ".join("".join(draw.choice("aeionrst") for _ in range(draw.randint(2, 7))) for _ in range(n))


def edited(draw, text, changes):
    parts = text.split(" ")
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = "changed"
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: exact and near copies, shared passages, repeats, null, empty, accents and one long text."""
    draw = random.Random(5)
    base = [words(draw, draw.randint(5, 220)) for _ in range(40)]
    passage = words(draw, 90)
    found = base + base[:5] + [edited(draw, t, 2) for t in base[5:20]] + [edited(draw, base[30], 1) for _ in range(12)]
    found += [f"{words(draw, 30)}\n{passage}\n{words(draw, 20)}" for _ in range(6)]
    found += [None, None, "", "a", " \n\t", "é" * 450, "ab" * 500, words(draw, 5000), "Ünï cödé \U0001F600 Σίσυφος"]
    return [(k if k % 17 else None, text, "x", "clash", 1) for k, text in enumerate(found)]


def test_row_ids_do_not_depend_on_file_splits(spark, saved):
    docs = saved([(k, f"text {k}") for k in range(500)], "doc_id long, text string", files=7)
    path = docs.inputFiles()[0].rsplit("/", 1)[0]
    found = []
    for size in ("1k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        found.append({r["doc_id"]: r["row_id"] for r in with_row_id(spark.read.parquet(path)).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found[0] == found[1] and len(set(found[0].values())) == 500


def test_row_ids_need_no_python_worker(saved):
    rows = with_row_id(saved([(1,), (2,)], "doc_id long"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" in plan and "LogicalRDD" not in plan


def test_packing_is_gapless_and_whole(saved, texts):
    rows = packing.pack_documents(saved(texts, DOC), max_tokens=64).toPandas()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = Counter()
    for doc_id, text, *_ in texts:
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start:start + 64], "<u4").tobytes()
            wanted[(doc_id, piece, start, len(part) // 4, zlib.crc32(part))] += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    found = Counter((None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in rows[columns].itertuples(index=False))
    assert found == wanted
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    sums = placed.groupby("sequence_id")["length"].sum()
    assert sums.max() <= 64 and len(sums) <= math.ceil(sums.sum() / 64) * 1.1 + 1


def test_words_and_added_tokens_encode_like_the_library():
    spec = tokens.read_tokenizer()
    whole, own = Tokenizer.from_str(spec), tokens.WordEncoder(spec)
    some = ["foo <|endoftext|> bar", "<|ENDOFTEXT|>", "plain words", "", "x<|startoftext|><|endoftext|>", "<| end |>"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(some)] == [
        whole.encode(text, add_special_tokens=False).ids for text in some]


def test_workers_give_freed_memory_back():
    def held():
        with open("/proc/self/smaps_rollup") as file:
            return int(re.search(r"Anonymous:\s+(\d+)", file.read())[1]) // 1024

    batches, kept = common.freeing(iter([1, 2])), []
    next(batches)
    some = [b"x" * 100_000 for _ in range(2_000)]
    kept.append(some.pop())  # the last one keeps the C library from giving back the others by itself
    most = held()
    del some
    next(batches)
    assert held() < most - 150


def test_known_words_are_held_compactly():
    encoder = tokens.WordEncoder(tokens.read_tokenizer())
    encoder.encode(["one two three", "four five"])
    assert encoder.ids.nbytes == 2 * len(encoder.ids) > 0


def test_plan_fills_gaps_exactly():
    counts = np.zeros(101, int)
    counts[[60, 30, 10, 25, 15, 100]] = [4, 2, 2, 2, 2, 3]
    plan = packing.plan_sequences(counts)
    assert (plan["sequence"] + plan["times"]).max() == 7
    assert plan.groupby("length")["times"].sum().to_dict() == {60: 4, 30: 2, 10: 2, 25: 2, 15: 2, 100: 3}


def test_similar_documents_match_brute_force(saved, texts):
    docs = saved(texts, DOC)
    rows = similar.similar_documents(docs).toPandas()
    held = {r["row_id"]: r["text"] or "" for r in
            similar.with_row_id(docs.select("text")).collect()}
    grams = {}
    for text in set(held.values()):
        parts = text.lower().split()
        grams[text] = {tuple(parts[i:i + 5]) for i in range(max(len(parts) - 4, 1))} if parts else set()
    links = Counter()
    for a, b in itertools.combinations(grams, 2):
        if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links.update([a, b])
    assert sum(links.values()) > 40
    assert {r.row_id: r.n_links for r in rows.itertuples()} == {k: links[t] for k, t in held.items()}
    assert rows["copies"].tolist() == [Counter(held.values())[held[k]] for k in rows["row_id"]]
    alone = rows[rows["n_links"] == 0]
    assert all(len({held[k] for k in group["row_id"]}) == 1 for _, group in alone.groupby("first_row"))


def test_large_groups_are_verified_in_blocks(saved, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 7)
    draw = random.Random(2)
    base = words(draw, 150)
    rows = [(k, edited(draw, base, 1)) for k in range(40)]
    found = similar.similar_documents(saved(rows, "doc_id long, text string")).toPandas()
    assert found["first_row"].nunique() == 1
    distinct = len({text for _, text in rows})
    assert (found["n_links"] == distinct - 1).all()


def test_components(spark):
    edges = [(1, 2), (3, 2), (3, 4), (10, 11), (11, 10), (7, 7), (4, 9), (12, 11)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 9: 1, 10: 10, 11: 10, 12: 10}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_banded_edit_distance(limit):
    draw = random.Random(limit)
    pairs = []
    for _ in range(600):
        a = [draw.choice("abé") for _ in range(draw.randint(0, 12))]
        b = a.copy()
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(b))
            b[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é"])
        pairs.append(("".join(a), "".join(b)))
    near = lines.edits_within([a for a, _ in pairs], [b for _, b in pairs], limit)
    assert near.tolist() == [distance(a, b) <= limit for a, b in pairs]


def test_repeated_lines_match_brute_force(saved):
    draw = random.Random(8)
    pool = [words(draw, 8) for _ in range(12)] + ["short", "shore", "", "  "]
    near = [line[:9] + "#" + line[9 + k:] for k, line in enumerate(pool[:6])]
    rows = [(k, "\n".join(draw.choice(pool + near) for _ in range(4)), "x") for k in range(30)] + [(99, None, "x"), (5, "", "x")]
    docs = saved(rows, "doc_id long, text string, row_id string")
    order = [r["text"] for r in lines.with_row_id(docs.select("text"), "at").orderBy("at").collect()]
    places = [(line.strip(), at, k) for at, text in enumerate(order) for k, line in enumerate((text or "").split("\n"))]
    first = {}
    for line, at, k in places:
        first.setdefault(line, (at, k))
    gone = {line for line in first if len(line) >= 30 and any(
        first[o] < first[line] and len(o) >= 30 and distance(o, line) <= 2 for o in first)}
    wanted = []
    for at, text in enumerate(order):
        kept = [line for k, line in enumerate((text or "").split("\n"))
                if not line.strip() or (line.strip() not in gone and first[line.strip()] == (at, k))]
        wanted.append(None if text is None else "\n".join(kept))
    found = lines.remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "row_id", "n_lines", "n_removed"]
    assert gone and Counter(r["text"] for r in found.collect()) == Counter(wanted)


def test_long_lines_with_an_edit_are_found(saved):
    draw = random.Random(3)
    line = words(draw, 900)
    docs = saved([(1, line), (2, line[:700] + "y" + line[700:]), (3, line[:90] + "yyy" + line[90:])], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in lines.remove_repeated_lines(docs).collect()) == [0, 0, 1]


def test_letter_counts_never_pass_the_edits(spark):
    draw = random.Random(4)
    pairs = []
    for _ in range(200):
        line = "".join(draw.choice("abcdefgh é") for _ in range(draw.choice([40, 900, 3000])))
        at = draw.randrange(len(line))
        pairs.append((line, line[:at] + draw.choice(["", "z", "zq"]) + line[at + draw.randrange(2):]))
    counted = spark.createDataFrame([(lines.letter_counts(a), lines.letter_counts(b)) for a, b in pairs], "a long, b long")
    apart = [r[0] for r in counted.select(lines.counts_differ(F.col("a"), F.col("b"))).collect()]
    assert max(apart) <= 4 and any(apart)


def test_repeated_passages_match_brute_force(saved, texts):
    length = 400
    data = [(text or "").encode() for _, text, *_ in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    wanted = Counter()
    for (doc_id, *_), d in zip(texts, data):
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        kept = bytes(x for x, gone in zip(d, covered) if not gone)
        wanted[(doc_id, len(d), sum(covered), len(re.findall(b"\1+", bytes(covered))), hashlib.sha256(kept).hexdigest())] += 1
    rows = passages.remove_repeated_passages(saved(texts, DOC)).drop("kept").collect()
    assert Counter(map(tuple, rows)) == wanted
    assert sum(r["n_removed"] for r in rows) > 5_000


def test_benchmark_overlaps_survive_substitutions(saved):
    draw = random.Random(4)
    items = [(k, words(draw, 24)) for k in range(6)] + [(None, None), (8, ""), (9, "two words")]
    changed = items[1][1].split(" ")
    changed[7], changed[18] = "other", "words"
    held = [(0, f"{words(draw, 50)} {items[0][1].upper()}!! {words(draw, 9)}"), (1, words(draw, 9) + " " + " ".join(changed)),
            (2, words(draw, 300)), (3, items[2][1][:30]), (4, None), (5, ""), (0, items[0][1]), (None, items[3][1])]
    found = leakage.benchmark_overlaps(saved(held, "doc_id long, text string"), saved(items, "item_id long, text string"))
    assert Counter((r["doc_id"], r["item_id"]) for r in found.collect()) == Counter([(0, 0), (0, 0), (1, 1), (None, 3)])
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_short_benchmark_items_survive_every_allowed_substitution(saved):
    items, held = [], []
    for size, changes in ((2, 0), (4, 0), (5, 1), (7, 1), (8, 1), (10, 2), (12, 2)):
        item = [f"w{size}x{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        for places in itertools.combinations(range(size), changes):
            text = ["other" if k in places else word for k, word in enumerate(item)]
            held.append((size, " ".join(["before", *text, "after"])))
    found = leakage.benchmark_overlaps(saved(held, "doc_id long, text string"), saved(items, "item_id long, text string"))
    assert Counter((r["doc_id"], r["item_id"]) for r in found.collect()) == Counter((size, size) for size, _ in held)


def test_language_model_predicts_held_out_texts(saved):
    draw = random.Random(1)
    letters = {"one": "aeioulmn", "two": "ßäükrtzw", "three": "ñóásdjl"}
    rows = [(k, " ".join("".join(draw.choices(letters[name], k=5)) for _ in range(20)), name)
            for k in range(200) for name in letters]
    docs = saved(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 5 != 0"))
    odd = saved([(1, None, "one"), (2, "", "one"), (3, "123 !?", None)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs.where("doc_id % 5 = 0").unionByName(odd), model).toPandas()
    judged = found[found["lang_pred"] != "und"]
    assert len(judged) == 120 and (judged["lang"] == judged["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all() and (found["lang_pred"] == "und").sum() == 3
    assert language.train_language_model(odd) is None


def test_base_scores_and_order_of_texts(saved, texts):
    rows = [(doc_id, text, k % 4 == 0) for k, (doc_id, text, *_) in enumerate(texts)]
    found = scoring.score_texts(saved(rows, "doc_id long, text string, held_out boolean")).collect()
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    cut = [[*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(lower)), None] for _, text, _ in rows]
    seen = Counter(w for row, tokens in zip(rows, cut) if not row[2] for w in tokens)
    total, distinct = sum(seen.values()), len(seen)
    wanted = sorted((row[2], len(tokens), sum(seen[w] > 0 for w in tokens), total,
                     round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens), 6))
                    for row, tokens in zip(rows, cut))
    assert sorted((r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
                  for r in found) == wanted
    assert all(r["score"] < 0 for r in found)


def test_scores_count_rare_words_like_common_ones(saved, texts, monkeypatch):
    rows = [(k, text, k % 4 == 0) for k, (_, text, *_) in enumerate(texts)]
    docs = saved(rows, "doc_id long, text string, held_out boolean")
    all_common = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs).collect()}
    monkeypatch.setattr(scoring, "COMMON_WORDS", 20)
    assert {r["doc_id"]: r["score"] for r in scoring.score_texts(docs).collect()} == pytest.approx(all_common, rel=1e-5)


def test_attention_learns_from_whole_texts(saved, monkeypatch):
    # A start on a few short excerpts, and next to no weight on word counts.
    monkeypatch.setattr(scoring, "SAMPLE_TEXTS", 4)
    monkeypatch.setattr(scoring, "SAMPLE_CHARS", 20)
    monkeypatch.setattr(scoring, "WEIGHTS", (1e-12, 1.0, 1e-12))
    draw = random.Random(6)
    pool = "river stone garden window market bridge winter candle forest silver".split()
    rows = [(k, " ".join(draw.choices(pool, k=200)), k % 10 == 0) for k in range(60)]
    found = scoring.score_texts(saved(rows, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    # Ten equally likely words: about -1 each.
    assert all(r["score"] / r["n_tokens"] > -1.2 for r in found)


def test_attention_is_fitted_in_tasks(saved):
    # The session's own process keeps no vocabulary and adds up no task's fit.
    tokens.word_encoder.cache_clear()
    rows = [(k, f"word{k % 7} and word{k % 5}", k % 4 == 0) for k in range(40)]
    assert scoring.score_texts(saved(rows, "doc_id long, text string, held_out boolean")).count() == 40
    assert tokens.word_encoder.cache_info().currsize == 0


@pytest.mark.parametrize("size", [50, 70_000])
def test_rows_are_summed_by_place(size):
    draw = np.random.default_rng(4)
    at = np.minimum(draw.geometric(0.05, 3_000), size) - 2
    at[0] = size - 1
    rows = draw.random((3_000, 3))
    wanted = np.zeros((size, 3))
    np.add.at(wanted, at[at >= 0], rows[at >= 0])
    places, sums = attention.summed_rows(at, rows)
    assert set(places) == set(at[at >= 0])
    assert sums == pytest.approx(wanted[places])


def test_attention_changes_only_the_ids_it_meets():
    draw = np.random.default_rng(5)
    ids, sizes = draw.integers(2, 39, 2_000), np.full(20, 100)
    ids[99::100] = 39
    fit = attention.start_fit(ids, sizes, 40, 1, epochs=1)
    before = fit.weights["embed"].copy()
    fit.learn(np.where(ids < 39, ids % 10 + 2, ids), sizes)
    changed = (fit.weights["embed"] != before).any(1)
    assert changed[2:12].all() and not changed[12:39].any()


def test_attention_slopes_are_those_of_the_scores():
    draw = np.random.default_rng(7)
    ids, sizes = draw.integers(2, 39, 150), np.array([70, 16, 64])
    ids[np.cumsum(sizes) - 1] = 39
    fit = attention.start_fit(ids, sizes, 40, 1, epochs=1)
    inputs, targets, runs = attention.lay_targets(ids, sizes, 1)
    seen = inputs[runs[:, None] + np.arange(-1, attention.RUN)].reshape(len(runs), -1)
    wanted = targets[runs[:, None] + np.arange(attention.RUN)].reshape(len(runs), -1)
    to_x = np.zeros((*seen.shape, attention.SIZE), np.float32)
    blame = np.zeros((*wanted.shape, attention.EXPERTS), np.float32)
    slopes = {name: np.zeros_like(w) for name, w in fit.weights.items() if name != "embed"}
    fit.find_slopes(seen, wanted, to_x, blame, slopes)
    slopes["embed"] = np.zeros_like(fit.weights["embed"])
    np.add.at(slopes["embed"], seen[seen >= 0], to_x[seen >= 0])
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        totals = []
        for step in (0.01, -0.01):
            fit.weights[name][at] += step
            totals.append(fit.model().log10(ids, sizes).astype(float).sum() * np.log(10))
            fit.weights[name][at] -= step
        assert (totals[0] - totals[1]) / 0.02 == pytest.approx(slope[at], rel=0.02)


def test_attention_scores_sum_to_one():
    draw = np.random.default_rng(3)
    ids = draw.integers(2, 39, 3_000)
    sizes = np.full(30, 100)
    ids[99::100] = 39
    model = attention.start_fit(ids, sizes, 40, 1, epochs=1).model()
    before = ids[:20]
    total = sum(10 ** model.log10(np.append(before, last), np.array([21]))[-1] for last in range(40))
    assert total == pytest.approx(1, abs=1e-3)


def test_empty_tables(spark, saved):
    none = saved([], DOC, files=1)
    items = saved([], "item_id long, text string", files=1)
    assert packing.pack_documents(none).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert leakage.benchmark_overlaps(none, items).count() == 0
    assert language.identify_languages(none, language.train_language_model(none)).count() == 0
    assert scoring.score_texts(none.selectExpr("doc_id", "text", "true AS held_out")).count() == 0


def test_id_filter_never_misses(spark, monkeypatch):
    rows, ids = spark.range(3000).withColumnRenamed("id", "row_id"), spark.range(0, 3000, 7).withColumnRenamed("id", "row_id")
    for size in (1, 1 << 20):
        monkeypatch.setattr(common, "FILTER_WORDS", size)
        listed = {r["row_id"] for r in common.may_hold(rows, ids).where("listed").collect()}
        assert listed >= set(range(0, 3000, 7))
    assert len(listed) < 450
    assert common.may_hold(rows, ids.limit(0)).where("listed").count() == 0
