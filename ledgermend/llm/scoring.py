"""How probable texts are under a language model learned from the corpus.

A word's probability is a weighted mean of three: the product over its subwords
of a causal self-attention model, its share of all training words, and its share
of the words before it in the text.  Word counts and the attention model cover the
whole training corpus: the model starts on a few excerpts and then learns from
every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.attention import AttentionModel, Fit, start_fit
from ledgermend.llm.common import store, text_batches, text_chunks, with_row_id
from ledgermend.llm.hashing import SpanHashes
from ledgermend.llm.tokens import WordEncoder, read_tokenizer, word_encoder

# Excerpts, of at most so many characters each, that the attention model starts on.
SAMPLE_TEXTS = 1_500
SAMPLE_CHARS = 3_000
# The most common words, sent to every task with their counts, at most.
COMMON_WORDS = 1 << 18
# Weights of a word's share of the corpus, its attention score, and its share of the text so far.
WEIGHTS = (0.12, 0.8, 0.08)
LN10 = float(np.log(10))
HELD_COUNTS = 1_000_000
# Numbers of a fit that are added up together.
PART_NUMBERS = 1 << 14


def word_hashes(texts: list[str]) -> np.ndarray:
    """A hash of every word of ``texts`` in order: runs without ASCII white space, A-Z in lower case."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    blank = np.append(True, (data == 32) | ((data >= 9) & (data <= 13)))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    return SpanHashes(data)(starts, ends).view(np.int64)


def earlier_share(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word the share of the words before it, in its own text, that are equal to it.

    ``words`` are numbers from 0.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Texts are in order already; short numbers are sorted by their digits, without comparisons.
    order = np.argsort(words.astype(np.uint16) if words.max(initial=0) < 1 << 16 else words, kind="stable")
    new = np.append(True, (np.diff(words[order]) != 0) | (np.diff(text[order]) != 0))
    runs = np.flatnonzero(new)
    equal = np.empty(len(words), np.int64)
    equal[order] = np.arange(len(words)) - np.repeat(runs, np.diff(np.append(runs, len(words))))
    before = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return equal / np.maximum(before, 1)


def blend(share: np.ndarray, parts: np.ndarray, recent: np.ndarray) -> np.ndarray:
    """log10 of the weighted mean of three probabilities, the first two given as log10."""
    best = np.maximum(parts, share)
    first, second, third = WEIGHTS
    with np.errstate(divide="ignore"):
        both = best + np.log10(first * 10 ** (share - best) + second * 10 ** (parts - best))
        return np.logaddexp(both * LN10, np.log(third * recent)) / LN10


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, by word hash; the ends of texts are not in it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.Series] = []
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in text_chunks(texts):
                words, counts = np.unique(word_hashes(texts[first:last]), return_counts=True)
                held.append(pd.Series(counts, words))
                if sum(map(len, held)) > HELD_COUNTS:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)

    def summed(parts: list[pd.Series]) -> pd.DataFrame:
        total = pd.concat(parts).groupby(level=0).sum()
        return pd.DataFrame({"word": total.index, "n": total.to_numpy()})

    return docs.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The words counted at least ``least`` times, as (least, sorted hashes, counts).

    ``least`` is the smallest power of two that at most ``most`` words reach.
    """
    sizes = {r["power"]: r["words"] for r in counts.groupBy(
        F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("words")).collect()}
    power, total = 63, 0
    while power > 0 and total + sizes.get(power - 1, 0) <= most:
        power -= 1
        total += sizes.get(power, 0)
    rows = counts.where(F.col("n") >= 2 ** power).orderBy("word").toPandas()
    return 2 ** power, rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def start_attention(docs: DataFrame, texts: int, spec: str) -> Fit | None:
    """A first fit, by one task, to excerpts of at most SAMPLE_TEXTS of ``texts`` training texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some = [text for batch in batches for text in batch["text"]]
        if some:
            encoder = word_encoder(spec)
            ids, sizes = closed_texts(encoder, some)
            fit = start_fit(ids, sizes, encoder.size, encoder.blank_id)
            for name, table in (fit.weights | {"": fit.experts}).items():
                yield pd.DataFrame({"name": [name], "start": [fit.start], "width": [table.shape[1]],
                                    "numbers": [table.astype("<f4").tobytes()]})

    draw = F.xxhash64("text", "doc_id")
    start = F.pmod(draw, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    some = (docs.where((F.pmod(draw, F.lit(1_000_003)) < 1_000_003.0 * SAMPLE_TEXTS / max(texts, 1)) & (F.col("text") != ""))
            .select(draw.alias("draw"), F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
            .orderBy("draw").limit(SAMPLE_TEXTS))
    rows = some.select("text").mapInPandas(run, "name string, start int, width int, numbers binary").collect()
    tables = {row["name"]: np.frombuffer(row["numbers"], "<f4").reshape(-1, row["width"]) for row in rows}
    return Fit(tables, tables.pop(""), rows[0]["start"]) if rows else None


def learn_attention(docs: DataFrame, texts: int, spec: str) -> AttentionModel | None:
    """Fit the attention model to all of ``docs``, whole texts, each task going on from the same first fit."""
    first_fit = start_attention(docs, texts, spec)
    if not first_fit:
        return None
    weights, experts, start = first_fit.weights, first_fit.experts, first_fit.start

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, fit, tokens = word_encoder(spec), Fit(weights, experts, start), 0
        for batch in batches:
            some = batch["text"].tolist()
            for first, last in text_chunks(some):
                ids, sizes = closed_texts(encoder, some[first:last])
                fit.learn(ids, sizes)
                tokens += len(ids)
        if tokens:
            sums = fit.sums(tokens).astype("<f4")
            for part, at in enumerate(range(0, len(sums), PART_NUMBERS)):
                yield pd.DataFrame({"part": [part], "sums": [sums[at:at + PART_NUMBERS].tobytes()]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"], batch["sums"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums, "<f4").astype("<f8")
        if totals:
            yield pd.DataFrame({"part": list(totals), "sums": [total.tobytes() for total in totals.values()]})

    # The tasks' sums meet part by part in other tasks, so only one set of them comes here.
    learned = docs.select("text").mapInPandas(run, "part int, sums binary").repartition("part").mapInPandas(
        add_up, "part int, sums binary").collect()
    return first_fit.merged(np.concatenate([np.frombuffer(row["sums"], "<f8") for row in sorted(learned)])).model()


def closed_texts(encoder: WordEncoder, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``texts``, each closed by the end mark, and how many each text has."""
    ids, sizes, words = encoder.encode_words(texts)
    return with_ends(ids, sizes, words, encoder.end_id)[:2]


def with_ends(ids: np.ndarray, word_sizes: np.ndarray, words: np.ndarray,
              end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Close every text with ``end_id``, a word of its own: (ids, ids per text, ids per word)."""
    word_ends = np.cumsum(words)
    stops = np.append(0, np.cumsum(word_sizes))[word_ends]
    return (np.insert(ids, stops, end_id), np.diff(stops, prepend=0) + 1,
            np.insert(word_sizes, word_ends, 1))


def score_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Score every row of ``docs (doc_id, text, held_out)``, learning from those not held out.

    Returns doc_id, held_out, n_tokens (words and the end of the text), n_known
    (tokens seen in training), train_tokens, base_score (log10 probability with
    add-one smoothed word counts) and score (the model's).  A null text counts as
    empty and a null held_out as held out; repeated rows count and are scored each.
    With nothing to learn from, the score is the base score.  ``docs`` is a table
    read from files; other columns are ignored.
    """
    spec = read_tokenizer(tokenizer_path)
    rows = with_row_id(text_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(
        "held_out", F.lit(True)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text")))
    training = rows.where("NOT held_out")
    counts = store(count_words(training), "score-counts")
    texts = training.count()
    totals = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens, distinct = totals[1] + texts, totals[0] + (texts > 0)
    per_token = float(np.log10(train_tokens + distinct + 1))
    least, common, times = common_words(counts, COMMON_WORDS)
    model = learn_attention(training, texts, spec)

    def judge(encoder: WordEncoder, some: list[str]) -> Iterator[tuple]:
        hashes = word_hashes(some)
        ids, sizes, words = encoder.encode_words(some)
        # Each different word is looked up once; kinds number them from 1, and 0 is the end.
        distinct, kinds = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(common, distinct), max(len(common) - 1, 0))
        known = common[at] == distinct if len(common) else np.zeros(len(distinct), bool)
        seen = np.where(known, times[at], 0) if len(common) else np.zeros(len(distinct), np.int64)
        known, seen = known[kinds], seen[kinds]
        ends = np.cumsum(words)
        logs = np.log10(np.insert(seen, ends, texts) + 1.0)
        counted = np.insert(known, ends, True)
        first = np.append(0, np.cumsum(words + 1)[:-1])
        base = np.add.reduceat(np.where(counted, logs, 0), first)
        score, mixed = None, np.zeros(len(logs))
        if model:
            recent = earlier_share(np.insert(kinds + 1, ends, 0), words + 1)
            ids, text_sizes, sizes = with_ends(ids, sizes, words, encoder.end_id)
            parts = np.add.reduceat(model.log10(ids, text_sizes).astype(np.float64), np.cumsum(sizes) - sizes)
            share = np.where(counted, logs - per_token, -np.inf)
            mixed = blend(share, parts, recent)
            score = np.add.reduceat(mixed, first)
        for k, (start, end) in enumerate(zip(ends - words, ends)):
            uncounted = ~known[start:end]
            rare, rest = hashes[start:end][uncounted], mixed[first[k]:first[k] + words[k]][uncounted]
            yield (int(words[k]) + 1, int(words[k]) - len(rare) + (texts > 0), base[k],
                   None if score is None else score[k], rare, rest)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(spec)
        for batch in batches:
            some = batch["text"].tolist()
            made = [row for first, last in text_chunks(some) for row in judge(encoder, some[first:last])]
            made = pd.DataFrame(made, columns=["n_tokens", "common", "base", "score", "rare", "rest"], index=batch.index)
            yield batch[["row_id", "doc_id", "held_out"]].astype({"doc_id": "Int64"}).join(made)

    scored = store(rows.mapInPandas(run, "row_id long, doc_id long, held_out boolean, n_tokens long, common long, "
                                         "base double, score double, rare array<long>, rest array<double>"), "score-rows")
    # A rare word's corpus share joins the rest of its probability here; apart is how far it stands above that.
    apart = F.log10((F.col("n") + 1.0) * WEIGHTS[0]) - per_token - F.col("rest")
    gain = F.greatest(apart, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(apart)))
    rare = scored.select("row_id", F.explode(F.arrays_zip("rare", "rest")).alias("one")).select(
        "row_id", F.col("one.rare").alias("word"), "one.rest").join(counts.where(F.col("n") < least), "word").groupBy("row_id").agg(
        F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"), F.sum(gain).alias("rare_gain"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * per_token
    return scored.drop("rare", "rest").join(rare, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        F.coalesce(F.col("score") + F.coalesce("rare_gain", F.lit(0.0)), base).alias("score"))
