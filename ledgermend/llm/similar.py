"""Documents that share most of their word n-grams, by MinHash banding.

Equal texts are first folded into one.  Each text's MinHash values are cut into
bands sized for the recall asked for at the similarity threshold; texts that
agree in a band become candidates.  Candidate groups are then verified on full
n-gram sets, in blocks of bounded size, so a large group of near copies is
shared out over many tasks and its pairs are counted but never written out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import freeing, may_hold, store, text_batches, with_row_id
from ledgermend.llm.components import connected_components
from ledgermend.llm.hashing import SpanHashes, mixed

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 256
# A verification block holds about so many texts and n-grams.
BLOCK_TEXTS = 1_000
BLOCK_GRAMS = 1_000_000


def band_shape(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective shape that finds ``recall`` of pairs at ``similarity``."""
    best = None
    for rows in range(1, max_hashes + 1):
        missed = max(1 - similarity ** rows, 1 - recall)
        bands = max_hashes + 1 if missed == 1 else math.ceil(math.log(1 - recall) / math.log(missed))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this recall")
    return best


def ngram_hashes(text: str, words: int = WORDS) -> np.ndarray:
    """One hash per word n-gram, in order; a shorter text is one n-gram, an empty one none."""
    parts = " ".join(text.lower().split()).encode("utf-8", "surrogatepass")
    if not parts:
        return np.empty(0, np.uint64)
    data = np.frombuffer(parts, np.uint8)
    blanks = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.append(blanks, len(data))
    n = max(len(starts) - words + 1, 1)
    return SpanHashes(data)(starts[:n], ends[-n:])


class BandHasher:
    """MinHash values of an n-gram set, folded to one hash per band."""

    def __init__(self, bands: int, rows: int):
        draw = np.random.default_rng(7)
        n = bands * rows
        self.shape = (bands, rows)
        self.scale = (draw.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.shift = draw.integers(0, 1 << 32, n, np.uint32)[:, None]
        self.fold = draw.integers(0, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.own = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def __call__(self, grams: np.ndarray, step: int = 512) -> np.ndarray:
        short = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.scale), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), step):
            values = self.scale * short[at:at + step]
            values += self.shift
            np.minimum(least, values.min(axis=1), out=least)
        folded = least.reshape(self.shape).astype(np.uint64) @ self.fold
        return mixed(folded ^ self.own).view(np.int64)


def sketch_texts(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per row of ``docs (row_id, doc_id, text)``: a text digest, band hashes and set size."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = BandHasher(bands, rows)
        for batch in freeing(batches):
            out = []
            for text in batch["text"]:
                grams = ngram_hashes(text, words)
                out.append((hashlib.md5(text.encode("utf-8", "surrogatepass")).digest(),
                            hasher(grams) if len(grams) else [], len(grams)))
            made = pd.DataFrame(out, columns=["digest", "bands", "grams"], index=batch.index)
            yield batch[["row_id", "doc_id"]].astype("Int64").join(made)

    return docs.mapInPandas(run, "row_id long, doc_id long, digest binary, bands array<long>, grams int")


def linked_pairs(sets: list[np.ndarray], sides: np.ndarray, similarity: float) -> np.ndarray:
    """Index pairs (i < j) of ``sets`` with a Jaccard similarity of at least ``similarity``.

    Where both sides 0 and 1 occur, only pairs across them count.  Set overlaps come from a matrix product
    over the members that at least two sets hold.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    members, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = np.bincount(at, minlength=len(members)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[at]
    at, owner = column[at[keep]], owner[keep]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 8192
    for start in range(0, int(shared.sum()), width):
        first, last = np.searchsorted(at, [start, start + width])
        table = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        table[owner[first:last], at[first:last] - start] = 1
        common += table @ table.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = np.triu(common >= similarity * either - 1e-6, 1)
    if sides.any() and not sides.all():
        linked &= sides[:, None] != sides[None, :]
    return np.argwhere(linked)


def forest(n: int, pairs: np.ndarray) -> np.ndarray:
    """The least index reachable from each of ``n`` nodes over ``pairs``."""
    root = np.arange(n)
    while len(pairs):
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        before = root.copy()
        np.minimum.at(root, pairs[:, 0], low)
        np.minimum.at(root, pairs[:, 1], low)
        root = root[root]
        if (before == root).all():
            break
    return root


def verify_groups(docs: DataFrame, groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """Check all pairs inside each candidate group on full n-gram sets.

    ``groups (row_id, root, grams)`` lists the texts to compare.  Returns rows
    ``(node, other, links)``: links found for a text in one block, and a text it
    is connected with there.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("texts"), F.sum("grams").alias("all"))
    sizes = sizes.withColumn("blocks", F.ceil(F.greatest(
        F.col("texts") / BLOCK_TEXTS, F.col("all") / BLOCK_GRAMS)).cast("int"))
    total = sizes.where("blocks = 1").agg(F.sum("all"), F.sum("texts")).first()
    bins = max(1, math.ceil((total[0] or 0) / BLOCK_GRAMS * 2), math.ceil((total[1] or 0) / BLOCK_TEXTS))
    # Small groups share a task; each block of a large one meets every other block once.
    own = F.pmod(F.xxhash64("row_id"), F.col("blocks")).cast("int")
    dealt = groups.join(sizes, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "row_id", "root",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(
            F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("root"):
            if len(group) < 2:
                continue
            sets = [np.unique(ngram_hashes(text, words)) for text in group["text"]]
            ids = group["row_id"].to_numpy()
            pairs = linked_pairs(sets, group["side"].to_numpy(), similarity)
            if len(pairs):
                links = np.bincount(pairs.ravel(), minlength=len(ids))
                some = np.flatnonzero(links)
                out.append(pd.DataFrame({"node": ids[some], "other": ids[forest(len(ids), pairs)[some]],
                                         "links": links[some]}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "other": [], "links": []}).astype("int64")

    texts = may_hold(docs.select("row_id", "text"), groups).where("listed").drop("listed").join(dealt, "row_id")
    return texts.groupBy("cell").applyInPandas(run, "node long, other long, links long")


def similar_documents(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                      recall: float = RECALL) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)``, a table read from files, by similar text.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word
    n-grams (lower case, split at white space) reaches ``similarity``; linked
    and equal texts share a group.  Returns per row: row_id, doc_id, first_row
    (the group's first row), class_id (that row's doc_id), copies (rows with
    this very text) and n_links (different texts linked to it).  Null texts
    count as empty, and all empty texts as equal; other columns are ignored.
    """
    bands, rows = band_shape(similarity, recall)
    docs = with_row_id(text_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                                   F.coalesce("text", F.lit("")).alias("text")))
    sketches = store(sketch_texts(docs, words, bands, rows), "similar-sketches")
    texts = sketches.groupBy("digest").agg(F.min("row_id").alias("text_row"),
                                           F.count(F.lit(1)).alias("copies"))
    texts = store(texts, "similar-texts")
    firsts = sketches.join(texts.select(F.col("text_row").alias("row_id")), "row_id", "left_semi")
    hits = firsts.select("row_id", F.explode("bands").alias("band"))
    least = hits.groupBy("band").agg(F.min("row_id").alias("a"), F.count(F.lit(1)).alias("n"))
    edges = hits.join(least.where("n > 1").drop("n"), "band").select("a", F.col("row_id").alias("b"))
    groups = connected_components(edges, "similar-candidates").withColumnRenamed("node", "row_id")
    groups = store(groups.join(sketches.select("row_id", "grams"), "row_id"), "similar-groups")
    found = store(verify_groups(docs, groups, words, similarity), "similar-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")),
                                 "similar-classes")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    named = (texts.join(roots.withColumnRenamed("node", "text_row"), "text_row", "left")
             .join(links.withColumnRenamed("node", "text_row"), "text_row", "left")
             .withColumn("first_row", F.coalesce("root", "text_row")))
    names = sketches.select(F.col("row_id").alias("first_row"), F.col("doc_id").alias("class_id"))
    named = named.join(names, "first_row")
    return sketches.select("row_id", "doc_id", "digest").join(named, "digest").select(
        "row_id", "doc_id", "first_row", "class_id", "copies",
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
