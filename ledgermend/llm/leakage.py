"""Benchmark decontamination by spaced-seed hashing, on DataFrame functions only.

A spaced seed reads some of the tokens in a short window and ignores the rest,
so a substituted word spoils few of the hashes around it.  Seeds of documents
and benchmark items are joined; around each meeting point the two texts are
laid side by side and their equal tokens counted.  Items too short for the seeds
are cut into one run of tokens more than may differ, so one run is always intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import small_side, store, with_row_id

# 1: the token is hashed; 0: it may differ.
SEEDS = ("11010111", "1110011011", "110100110011")
# An overlap counts over this many tokens (the whole item, if shorter), with this share equal.
MIN_TOKENS = 13
MIN_EQUAL = 0.8


def token_hashes(text: Column) -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seed_hashes(texts: DataFrame, key: str, seeds: Sequence[str]) -> DataFrame:
    """``(key, at, seed)``: every spaced-seed hash of ``texts (key, tokens)`` and its first token's place.

    Where a seed reaches past the end, the missing tokens count as null.
    """
    shortest = min(map(len, seeds))
    placed = texts.where(F.size("tokens") >= shortest).select(
        key, "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - shortest)).alias("at"))

    def hashed(number: int, seed: str) -> Column:
        read = [F.get("tokens", F.col("at") + k) for k, used in enumerate(seed) if used == "1"]
        fits = F.col("at") + len(seed) <= F.size("tokens")
        return F.when(fits, F.xxhash64(F.lit(number), *read))

    made = F.array(*[hashed(number, seed) for number, seed in enumerate(seeds)])
    return placed.select(key, "at", F.explode(made).alias("seed")).where("seed IS NOT NULL")


def run_hash(at: Column, length: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.slice("tokens", at + 1, length))


def item_runs(items: DataFrame, min_equal: float) -> DataFrame:
    """``(item_row, item_at, length, seed)``: ``items (item_row, tokens)`` cut into one run more than tokens may differ."""
    size = F.size("tokens")
    parts = F.least(size, size - F.ceil(size * min_equal) + 1).cast("int")
    cut = items.where(size > 0).withColumn("parts", parts).select(
        "item_row", "tokens", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("k"))
    start, end = (F.floor((F.col("k") + one) * size / F.col("parts")).cast("int") for one in (0, 1))
    return cut.select("item_row", "tokens", start.alias("item_at"), (end - start).alias("length")).select(
        "item_row", "item_at", "length", run_hash(F.col("item_at"), F.col("length")).alias("seed"))


def text_runs(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``(row_id, at, seed)`` of every run of ``lengths`` tokens in ``texts (row_id, tokens)``."""
    placed = texts.where(F.size("tokens") > 0).select(
        "row_id", "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - 1)).alias("at"))
    made = F.array(*[F.when(F.col("at") + n <= F.size("tokens"), run_hash(F.col("at"), F.lit(n))) for n in lengths])
    return placed.select("row_id", "at", F.explode(made).alias("seed")).where("seed IS NOT NULL")


def side_by_side() -> tuple[Column, Column]:
    """Per item token whether the document's token beside it is equal, and the window with the most of them."""
    low = F.greatest(F.lit(0), -F.col("shift"))
    high = F.least(F.size("item_tokens"), F.size("tokens") - F.col("shift"))
    equal = F.transform(F.sequence(F.lit(0), F.size("item_tokens") - 1), lambda i: (
        (i >= low) & (i < high) & (F.get("item_tokens", i) == F.get("tokens", i + F.col("shift")))).cast("int"))
    windows = F.transform(F.sequence(F.lit(0), F.size("equal") - F.col("span")), lambda i: F.struct(
        F.aggregate(F.slice("equal", i + 1, F.col("span")), F.lit(0), lambda a, b: a + b).alias("n"),
        (-i).alias("before")))
    return equal, F.array_max(windows)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, seeds: Sequence[str] = SEEDS,
                       min_tokens: int = MIN_TOKENS, min_equal: float = MIN_EQUAL) -> DataFrame:
    """Passages that ``docs (doc_id, text)`` share with the benchmark ``items (item_id, text)``.

    Returns one row per document row and item that overlap: row_id, doc_id,
    item_id, doc_token and item_token (where the best window starts), n_tokens
    (its length) and n_equal.  At least ``min_equal`` of the window's tokens agree,
    position by position.  Null and empty texts overlap with nothing; repeated rows
    and items are each listed.
    ``docs`` is a table read from files; its other columns are ignored.
    """
    texts = with_row_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select(
        "row_id", "doc_id", token_hashes("text").alias("tokens"))
    passages = store(with_row_id(items.select("item_id", "text"), "item_row").select(
        "item_row", "item_id", token_hashes("text").alias("item_tokens")), "leak-items")
    wanted = passages.withColumnRenamed("item_tokens", "tokens")
    sought = store(seed_hashes(wanted.where(F.size("tokens") >= min_tokens), "item_row", seeds)
                   .withColumnRenamed("at", "item_at"), "leak-seeds")
    met = seed_hashes(texts, "row_id", seeds).join(small_side(sought), "seed").select("row_id", "item_row", "at", "item_at")
    runs = store(item_runs(wanted.where(F.size("tokens") < min_tokens), min_equal), "leak-runs")
    lengths = sorted(row["length"] for row in runs.select("length").distinct().collect())
    if lengths:
        met = met.unionByName(text_runs(texts, lengths).join(small_side(runs), "seed").select(*met.columns))
    hits = store(met.select("row_id", "item_row", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "leak-hits")
    held = small_side(store(hits.select("row_id").distinct(), "leak-rows"))
    equal, best = side_by_side()
    checked = (texts.join(held, "row_id", "left_semi").join(hits, "row_id").join(passages, "item_row")
               .withColumn("span", F.least(F.lit(min_tokens), F.size("item_tokens")))
               .withColumn("equal", equal).withColumn("best", best)
               .where(F.col("best.n") >= F.ceil(F.col("span") * min_equal)))
    found = checked.groupBy("row_id", "item_row").agg(F.max(F.struct(
        "best.n", -F.col("shift"), "doc_id", "item_id", "span", "best.before", "shift")).alias("top"))
    return found.select("row_id", "top.doc_id", "top.item_id",
                        (F.col("top.shift") - F.col("top.before")).cast("int").alias("doc_token"),
                        (-F.col("top.before")).cast("int").alias("item_token"),
                        F.col("top.span").alias("n_tokens"), F.col("top.n").alias("n_equal"))
