"""Single stages of the corpus pipeline, on made-up texts."""

import random

import corpus_pipeline


def test_documents_stay_when_none_has_a_language_label(spark, saved):
    rows = [(1, "some words", None), (2, "Σίσυφος", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = saved(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


# Made-up documents: their own columns are named like those that the stages use inside.
SCHEMA = "doc_id long, text string, lang string, row_id int, n_lines string, n_removed int, n_chars int"


def prose(draw, n):
    return " ".join("".join(draw.choice("aeionrst") for _ in range(draw.randint(2, 7))) for _ in range(n))


def rows_of(texts):
    return [(k, text, None, 7, "own", None, 0) for k, text in enumerate(texts)]


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_lines_are_kept_where_they_stand_first(spark, saved):
    draw = random.Random(1)
    line, other = prose(draw, 12), prose(draw, 9)
    docs = saved(rows_of([f"{line}\n{other}", line, "", None, f"{line}\nnew text"]), SCHEMA, files=1)
    found = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert {k: r["text"] for k, r in found.items()} == {0: f"{line}\n{other}", 2: "", 3: None, 4: "new text"}
    assert found[4]["n_chars"] == 8 and found[4]["n_lines"] == "own" and found[4]["n_removed"] is None


def test_one_of_each_group_stays(spark, saved):
    draw = random.Random(2)
    texts = [prose(draw, 120) for _ in range(4)]
    docs = saved(rows_of([*texts, texts[0], texts[1] + " more", None]), SCHEMA, files=1)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [0, 1, 2, 3, 6]


def test_whole_run(spark, tmp_path):
    draw = random.Random(3)
    item = prose(draw, 40)
    texts = [prose(draw, 60) for _ in range(6)]
    texts += [f"{prose(draw, 30)} {item} {prose(draw, 30)}", texts[0], "12 34 !?", None]
    spark.createDataFrame(rows_of(texts), SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(6))
    assert len({r["sequence_id"] for r in packed}) == 1


def test_stages_take_empty_tables(spark, saved, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = saved([], SCHEMA, files=1)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []


def test_texts_lose_their_lines_in_one_step(spark, saved):
    # A filter on the result must not clean every text a second time.
    docs = saved([(1, "one line\nanother line"), (2, "one line")], "doc_id long, text string")
    plan = corpus_pipeline.drop_repeated_lines(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    # Documents that are shuffled and those that are not are cleaned after they are joined again.
    assert plan.count("ArrowEvalPython") == 1
