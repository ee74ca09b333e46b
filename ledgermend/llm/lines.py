"""Removal of repeated and nearly repeated lines by a segment-partition edit join.

A line within ``max_edits`` edits of another shares at least one of its
``max_edits + 1`` segments with it, at nearly the same place.  Segments of all
lines are joined with length-aware substrings of all lines; only pairs that
meet are compared, with a banded bit-parallel edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermend.llm.common import freeing, may_hold, small_side, store, text_batches, text_chunks, with_row_id
from ledgermend.llm.hashing import SpanHashes, mixed

MAX_EDITS = 2
# Shorter lines match only when equal: few edits turn one short phrase into another.
MIN_CHARS = 30
# Lines that a task remembers, so as to sign common ones once.
SEEN_LINES = 200_000


def line_digests(lines: list[str]) -> np.ndarray:
    """Per line the two halves of its 128-bit digest."""
    digests = b"".join(hashlib.md5(line.encode("utf-8", "surrogatepass")).digest() for line in lines)
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def digest_lines(docs: DataFrame) -> DataFrame:
    """The different lines of each of ``docs (row_id, text)`` that are not blank, where they stand first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freeing(batches):
            texts, rows = batch["text"].tolist(), batch["row_id"].to_numpy()
            for start, end in text_chunks(texts):
                lines, places, sizes = [], [], []
                for text in texts[start:end]:
                    firsts: dict[str, int] = {}
                    for at, line in enumerate(text.split("\n")):
                        firsts.setdefault(line.strip(), at)
                    firsts.pop("", None)
                    lines += firsts.keys()
                    places += firsts.values()
                    sizes.append(len(firsts))
                digests = line_digests(lines)
                yield pd.DataFrame({"row_id": np.repeat(rows[start:end], sizes), "line": np.array(places, np.int32),
                                    "id": digests[:, 0], "rest": digests[:, 1]})

    return docs.select("row_id", "text").mapInPandas(run, "row_id long, line int, id long, rest long")


def substring_signatures(starts: np.ndarray, sizes: np.ndarray, hashes: SpanHashes,
                         max_edits: int) -> Iterator[tuple[bool, np.ndarray]]:
    """Signatures of the substrings that may equal a segment of a line as long or up to ``max_edits`` shorter.

    Segment ``k`` has at most ``k`` edits before it, or the remaining segments
    would have to match elsewhere, which bounds its shift from both ends.  Each
    comes with whether it is the line's own segment.
    """
    for shorter in range(max_edits + 1):
        other = sizes - shorter
        for k in range(max_edits + 1):
            low, high = k * other // (max_edits + 1), (k + 1) * other // (max_edits + 1)
            rest = max_edits - k
            for shift in range(max(-k, shorter - rest), min(k, shorter + rest) + 1):
                start, end = low + shift, high + shift
                fits = (start >= 0) & (end <= sizes)
                found = hashes(starts + np.where(fits, start, 0), starts + np.where(fits, end, 0))
                yield shorter == shift == 0, np.where(fits, sign(found, k, other), np.uint64(0))


def sign(hashes: np.ndarray, segment: int, sizes: np.ndarray) -> np.ndarray:
    return mixed(hashes ^ mixed(sizes.astype(np.uint64) * np.uint64(64) + np.uint64(segment)))


def signatures(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``(signature, id, segment)`` of every line long enough; common lines may come more than once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in freeing(batches):
            texts = batch["text"].tolist()
            for first, last in text_chunks(texts):
                lines = {line.strip() for text in texts[first:last] for line in text.split("\n")}
                lines = [line for line in lines if len(line) >= min_chars]
                ids = line_digests(lines)[:, 0]
                new = [at for at, one in enumerate(ids.tolist()) if one not in seen]
                if not new:
                    continue
                lines, ids = [lines[at] for at in new], ids[new]
                if len(seen) > SEEN_LINES:
                    seen.clear()
                seen.update(ids.tolist())
                sizes = np.array([len(line) for line in lines])
                starts = np.cumsum(sizes) - sizes
                codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
                for segment, found in substring_signatures(starts, sizes, SpanHashes(codes), max_edits):
                    some = found != 0
                    yield pd.DataFrame({"signature": found[some].view(np.int64), "id": ids[some], "segment": segment})

    return docs.select("text").mapInPandas(run, "signature long, id long, segment boolean")


def shared_signatures(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The ``signatures`` that different lines share, at least one of them as its own segment."""
    # Both reads of the signatures use one shuffle.
    rows = signatures(docs, max_edits, min_chars).repartition("signature")
    shared = rows.groupBy("signature").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.max("segment").alias("any")) \
        .where("low != high AND any").select("signature")
    return rows.join(shared.hint("shuffle_hash"), "signature").distinct()


def letter_counts(line: str) -> int:
    """How many characters of each of eight classes ``line`` has, modulo 256, a byte for each."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4")
    return int(np.bincount(codes % 8, minlength=8).astype(np.uint8).view("<i8")[0])


def counts_differ(a: Column, b: Column) -> Column:
    """By how much two ``letter_counts`` differ at least; one edit changes them by two at most."""
    first, second = ([F.shiftright(c, 8 * k).bitwiseAND(F.lit(255)) for k in range(8)] for c in (a, b))
    apart = [F.abs(one - other) for one, other in zip(first, second)]
    return sum((F.least(one, 256 - one) for one in apart[1:]), F.least(apart[0], 256 - apart[0]))


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the lines ``wanted (id, rest, row_id, line)``, with their ``letter_counts``."""
    held = store(wanted.groupBy("row_id").agg(F.collect_list(F.struct("id", "rest", "line")).alias("found")),
                 "line-holders")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for row_id, text, found in zip(batch["row_id"], batch["text"], batch["found"]):
                lines = text.split("\n")
                for one in found:
                    line = lines[one["line"]].strip()
                    made.append((one["id"], one["rest"], row_id, one["line"], line, letter_counts(line)))
            yield pd.DataFrame(made, columns=["id", "rest", "row_id", "line", "text", "counts"])

    return docs.join(small_side(held), "row_id").select("row_id", "text", "found").mapInPandas(
        run, "id long, rest long, row_id long, line int, text string, counts long")


def edits_within(firsts: list[str], seconds: list[str], max_edits: int) -> np.ndarray:
    """Whether each pair of texts is within ``max_edits`` edits.

    Bit-parallel: a machine word holds the differences between neighbouring cells
    of one column of the distance table, its top bit ``max_edits`` rows below the
    diagonal, and only the band of ``2 * max_edits + 1`` rows is compared.  All
    pairs advance together, a column at a time.
    """
    k, n = max_edits, len(firsts)
    # A shared start changes no distance and makes every text longer than the band.
    longer = ["\0" * (k + 1) + max(pair, key=len) for pair in zip(firsts, seconds)]
    shorter = ["\0" * (k + 1) + min(pair[::-1], key=len) for pair in zip(firsts, seconds)]
    rows = np.array([len(text) for text in longer], np.int64)
    columns = np.array([len(text) for text in shorter], np.int64)
    width = int(columns.max(initial=0))
    # Unequal padding keeps cells outside a text from matching.
    down = np.full((width + 2 * k + 1, n), 0x110000, np.uint32)
    across = np.full((width, n), 0x110001, np.uint32)
    for at, (a, b) in enumerate(zip(longer, shorter)):
        codes = np.frombuffer(a.encode("utf-32-le", "surrogatepass"), "<u4")[:width + k + 1]
        down[k:k + len(codes), at] = codes
        across[:len(b), at] = np.frombuffer(b.encode("utf-32-le", "surrogatepass"), "<u4")
    one, top = np.uint64(1), np.uint64(63)
    more = np.full(n, (1 << 64) - (1 << (63 - k)), np.uint64)
    less = np.zeros(n, np.uint64)
    distance = np.full(n, k)
    for j in range(width):
        same = np.zeros(n, np.uint64)
        for q in range(2 * k + 1):
            same |= (down[j + q] == across[j]).astype(np.uint64) << np.uint64(63 - 2 * k + q)
        flat = (((same & more) + more) ^ more) | same | less
        right_more, right_less = less | ~(flat | more), flat & more
        inside, ending = j < rows - k, (j >= rows - k) & (j < columns)
        distance += inside & (j < columns) & (flat >> top == 0)
        if ending.any():
            last_row = np.where(ending, 62 - (j - (rows - k)), 0).astype(np.uint64)
            distance += ending * ((right_more >> last_row & one).astype(np.int64)
                                  - (right_less >> last_row & one).astype(np.int64))
        more = right_less | ~((flat >> one) | right_more)
        less = (flat >> one) & right_more
    return (distance <= k) & (rows - columns <= k)


def close_pairs(pairs: DataFrame, max_edits: int) -> DataFrame:
    """The later lines ``(id, rest)`` of those ``pairs`` of texts that are within ``max_edits`` edits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("text", key=lambda texts: texts.str.len())
            firsts, seconds = batch["earlier_text"].tolist(), batch["text"].tolist()
            near = [edits_within(firsts[i:j], seconds[i:j], max_edits) for i, j in text_chunks(seconds)]
            yield batch.loc[np.concatenate(near), ["id", "rest"]] if near else batch[["id", "rest"]]

    return pairs.select("id", "rest", "text", "earlier_text").mapInPandas(run, "id long, rest long").distinct()


def nearly_repeated(docs: DataFrame, firsts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``(id, rest)`` of the lines within ``max_edits`` edits of one that stands earlier."""
    shared = store(shared_signatures(docs, max_edits, min_chars), "line-signatures")
    wanted = firsts.join(shared.select("id").distinct(), "id", "left_semi")
    texts = store(line_texts(docs, wanted), "line-texts")
    placed = shared.join(texts.select("id", "rest", "row_id", "line", "counts"), "id")
    earlier = placed.select("signature", *(F.col(c).alias(f"earlier_{c}") for c in placed.columns if c != "signature"))
    # Lines that share a segment but differ in their letters end here, not in the comparison.
    pairs = placed.join(earlier, "signature").where(
        (F.struct("earlier_row_id", "earlier_line") < F.struct("row_id", "line"))
        & (F.col("segment") | F.col("earlier_segment"))
        & (counts_differ(F.col("counts"), F.col("earlier_counts")) <= 2 * max_edits)) \
        .select("id", "rest", "earlier_id", "earlier_rest").distinct()
    other = texts.select(*(F.col(c).alias(f"earlier_{c}") for c in ("id", "rest", "text")))
    return close_pairs(pairs.join(texts.select("id", "rest", "text"), ["id", "rest"])
                       .join(other, ["earlier_id", "earlier_rest"]), max_edits)


def repeated_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``(row_id, lines)``: where in each text the lines stand that an earlier text or line repeats.

    Copies within one text are not listed.
    """
    lines = store(digest_lines(docs), "line-digests")
    firsts = store(lines.groupBy("id", "rest").agg(
        F.min_by("line", "row_id").alias("line"), F.min("row_id").alias("row_id"),
        F.count(F.lit(1)).alias("n")), "line-firsts")
    near = store(nearly_repeated(docs, firsts.drop("n"), max_edits, min_chars), "line-near")
    judged = store(firsts.join(near.withColumn("near", F.lit(True)), ["id", "rest"], "left")
                   .where("n > 1 OR near").select("id", "rest", F.col("row_id").alias("first_row"), "near"),
                   "line-judged")
    return lines.join(small_side(judged), ["id", "rest"]).where("near OR row_id != first_row") \
        .groupBy("row_id").agg(F.collect_list("line").alias("lines"))


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "integer").add("n_removed", "integer"))
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
    """Each text without the lines numbered in ``removed`` and without its own repeated lines."""
    out = []
    for text, gone in zip(texts, removed):
        if text is None:
            out.append((None, 0, 0))
            continue
        lines, kept = text.split("\n"), []
        gone, seen = frozenset(gone) if gone is not None else frozenset(), set()
        for at, line in enumerate(lines):
            bare = line.strip()
            if not bare or (at not in gone and bare not in seen):
                kept.append(line)
            seen.add(bare)
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS,
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep each line of ``docs``, a table read from files, where it stands first.

    A line goes if an earlier row or line holds the same text (white space at its
    ends aside) or, from ``min_chars`` characters on, one within ``max_edits``
    edits.  Every row stays with all its columns; ``text`` loses the lines, and
    ``n_lines`` and ``n_removed`` are added (or replaced).  Blank lines stay, null
    texts stay null, and repeated rows lose their lines like any other copy.
    """
    texts = with_row_id(text_batches(docs).select("text")).select("row_id", F.coalesce("text", F.lit("")).alias("text"))
    removed = store(repeated_lines(texts, max_edits, min_chars), "line-removed")
    marked = may_hold(with_row_id(docs.select(F.struct(*docs.columns).alias("doc"))), removed)
    # Only documents that may lose lines to others are shuffled.
    joined = marked.where("listed").join(removed.hint("shuffle_hash"), "row_id", "left").select("doc", "lines")
    alone = marked.where("NOT listed").select("doc", F.lit(None).cast("array<int>").alias("lines"))
    # Spark moves other functions into a later filter as well and would clean every text twice.
    clean = without_lines.asNondeterministic()
    judged = joined.unionByName(alone).select("doc", clean("doc.text", "lines").alias("cleaned"))
    kept = [F.col("cleaned.text").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c)
            for c in docs.columns if c not in ("n_lines", "n_removed")]
    return judged.select(*kept, "cleaned.n_lines", "cleaned.n_removed")
