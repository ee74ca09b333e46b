"""Language identification: sparse multinomial logistic regression on character n-grams.

N-grams of two and three letters (word edges count as a blank) are hashed into
a fixed number of buckets.  A text is its bucket shares weighted by inverse
document frequency.  The weights are learned with the follow-the-regularised-
leader rule and elastic-net penalties on a bounded sample, and a temperature
fitted on rows kept apart calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import freeing, text_batches, text_chunks

BUCKET_BITS = 15
# Labelled documents that the classifier is fitted on, at most; document frequencies use all.
SAMPLE_ROWS = 6_000
# Shares of single buckets are small; this puts them near one for the learning rate.
SHARE_SCALE = 30.0
UNDETERMINED = "und"
MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Per code unit up to 0xFFFF its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x10000, np.uint32)
    for code in range(0x10000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letters_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letters = letter_table()[np.minimum(codes, 0xFFFF)]
    for at in np.flatnonzero(codes > 0xFFFF):
        char = chr(codes[at])
        letters[at] = ord(char.lower()[0]) if char.isalpha() else 0
    return letters


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-gram buckets of ``texts`` in order, and where each text's grams end."""
    letters = letters_of("\n" + "\n".join(texts) + "\n")
    ends = np.cumsum([len(text) + 1 for text in texts])  # the blank after each text
    first, middle, last = letters[:-2], letters[1:-1], letters[2:]
    at = np.flatnonzero(middle)
    first, middle, last = first[at], middle[at], last[at]
    pair = first * MIX[0] ^ middle * MIX[1]
    grams = np.empty((len(at), 2), np.uint32)
    grams[:, 0] = pair * MIX[2]
    grams[:, 1] = (pair ^ last * MIX[2] ^ np.uint32(1)) * MIX[0]
    grams >>= np.uint32(32 - BUCKET_BITS)
    return grams.ravel(), 2 * np.searchsorted(at + 1, ends)


@dataclass
class LanguageModel:
    """Languages, one score row per bucket (idf times weight), biases and the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for first, last in text_chunks(texts):
            grams, ends = gram_buckets(texts[first:last])
            sizes = np.diff(ends, prepend=0)
            some = np.flatnonzero(sizes)
            if not len(some):
                continue
            sums = np.add.reduceat(self.table[grams], (ends - sizes)[some], axis=0)
            chances = softmax((sums / sizes[some, None] + self.bias) / self.temperature)
            names[first + some] = np.array(self.languages, object)[chances.argmax(1)]
            scores[first + some] = chances.max(1)
        return names.tolist(), scores


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Over all of ``docs``: how many texts there are, and how many hold each bucket."""
    buckets = 1 << BUCKET_BITS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, seen, rows = np.zeros(buckets, np.int64), np.zeros(buckets, bool), 0
        for batch in freeing(batches):
            texts = batch["text"].tolist()
            rows += len(texts)
            for first, last in text_chunks(texts):
                grams, ends = gram_buckets(texts[first:last])
                for start, end in zip([0, *ends[:-1]], ends):
                    seen[grams[start:end]] = True
                    held += seen
                    seen[:] = False
        some = np.flatnonzero(held)
        yield pd.DataFrame({"bucket": np.append(some, -1), "n": np.append(held[some], rows)})

    out = np.zeros(buckets + 1, np.int64)  # the last entry counts the texts
    for row in (docs.select("text").mapInPandas(run, "bucket int, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row["bucket"]] = row["n"]
    return int(out[-1]), out[:-1]


def sample_features(docs: DataFrame, rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(lang, buckets, shares) of at most ``rows`` labelled texts, as many per language as fit."""
    per_language = {r["lang"]: r["n"] for r in
                    docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not per_language:
        return []
    share = F.lit(0.0)
    for language, n in per_language.items():
        share = F.when(F.col("lang") == language, F.lit(rows / len(per_language) / n)).otherwise(share)
    draw = F.xxhash64("text", "doc_id")
    chosen = (docs.withColumn("draw", draw)
              .where((F.pmod("draw", F.lit(1_000_003)) / 1_000_003.0) < share)
              .orderBy("draw", "lang").limit(rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for language, text in zip(batch["lang"], batch["text"]):
                grams, _ = gram_buckets([text])
                buckets, counts = np.unique(grams, return_counts=True)
                if len(grams):
                    out.append((language, buckets.astype("<u4").tobytes(),
                                (counts / len(grams)).astype("<f4").tobytes()))
            yield pd.DataFrame(out, columns=["lang", "buckets", "shares"])

    found = chosen.select("lang", "text").mapInPandas(run, "lang string, buckets binary, shares binary")
    return [(r["lang"], np.frombuffer(r["buckets"], "<u4"), np.frombuffer(r["shares"], "<f4"))
            for r in found.collect()]


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: int, epochs: int = 3,
                alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-3,
                l2: float = 1e-3) -> np.ndarray:
    """Follow-the-regularised-leader weights; the last row holds the biases."""
    shape = ((1 << BUCKET_BITS) + 1, languages)
    pull, squares = np.zeros(shape), np.zeros(shape)

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        steps = (beta + np.sqrt(squares[at])) / alpha + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / steps)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, at, values = rows[k]
            now = weights(at)
            error = softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            root = np.sqrt(squares[at])
            squares[at] += slope ** 2
            pull[at] += slope - (np.sqrt(squares[at]) - root) / alpha * now
    return weights(np.arange(shape[0]))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature of least log loss on rows that the weights have not seen."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 20, 120)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on labelled ``docs (doc_id, text, lang)``; None if no labelled text has a letter.

    Document frequencies count all of ``docs``; the weights use a sample of at
    most ``sample_rows`` rows, of which every fifth only sets the temperature.
    """
    docs = text_batches(docs).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_features(docs, sample_rows)
    if not sample:
        return None
    texts, held = document_frequencies(docs)
    idf = np.append(np.log((1 + texts) / (1 + held)) + 1, 1.0)
    languages = sorted({language for language, _, _ in sample})
    bias = np.array([1 << BUCKET_BITS])

    def scaled(buckets: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.append(buckets, bias).astype(np.int64)
        return at, np.append(shares * SHARE_SCALE, 1.0) * idf[at]

    rows = [(languages.index(language), *scaled(b, s)) for language, b, s in sample]
    apart = rows[::5] if len(rows) >= 50 else []
    weights = fit_weights([r for k, r in enumerate(rows) if k % 5 or not apart], len(languages))
    scores = np.array([values @ weights[at] for _, at, values in apart])
    temperature = fit_temperature(scores, np.array([label for label, _, _ in apart], int))
    table = (weights * idf[:, None])[:-1] * SHARE_SCALE
    return LanguageModel(languages, table.astype(np.float32), weights[-1], temperature)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, judged by ``text`` alone.

    Null texts and texts without a letter get ``und`` and score 0, as does
    every text when nothing could be learned.  Rows, their order and all other
    columns stay; columns named lang_pred or score are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = batch.fillna("").tolist()
            names, scores = model.predict(rows) if model else ([UNDETERMINED] * len(rows), 0.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores}, index=range(len(rows)))

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    named = text_batches(docs).select(*kept, predict(F.col("text")).alias("predicted_language"))
    return named.select(*kept, "predicted_language.lang_pred", "predicted_language.score")

