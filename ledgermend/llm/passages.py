"""Exact removal of long byte strings that repeat anywhere in a collection.

Every string of ``length`` bytes holds one landmark: of the short grams in it,
the one with the least hash.  Equal strings have equal landmarks at the same
place, so texts are cut into pieces around landmarks, and only pieces that share
a landmark are sorted together.  Their Burrows-Wheeler order is built column by
column from the right: each round adds one symbol of every piece, re-sorts by it,
and updates the common prefixes of neighbours.  Symbols are read from, and
findings written to, sequential files, so memory holds a few numbers per piece.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import small_side, store, text_batches, with_row_id
from ledgermend.llm.hashing import SpanHashes, mixed

LENGTH = 400
GRAM = 64
# Starts that are looked at together in a very long text; places must fit in 24 bits.
SEGMENT = 8_000_000
PLACE = np.uint64((1 << 24) - 1)
# No byte of UTF-8 text; stands where a piece has no symbol.
BLANK = 0xFF
PIECES_PER_TASK = 100_000
PIECE_FIELDS = "row_id long, anchor long, content long, first int, starts int, before int"


def cut_pieces(data: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor, content, first, starts, before) of the pieces of one text.

    A piece holds the strings that start at ``first`` and the ``starts - 1`` places
    after it; its landmark stands ``before`` bytes behind ``first``.
    """
    width = length - gram + 1
    for at in range(0, len(data) - length + 1, SEGMENT):
        part = data[at:at + SEGMENT + length - 1]
        hashes = SpanHashes(part)
        places = np.arange(len(part) - gram + 1)
        grams = hashes(places, places + gram)
        ranks = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        ranks[:len(grams)] = (grams & ~PLACE) | places.astype(np.uint64)
        rows = ranks.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(grams) - width + 1
        landmark = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(landmark)) + 1])
        starts = np.diff(np.append(first, n))
        before = landmark[first] - first
        content = hashes(first, first + starts + length - 1) ^ mixed((before * length + starts).astype(np.uint64))
        yield grams[landmark[first]].view(np.int64), content.view(np.int64), first + at, starts, before


def list_pieces(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rows = [], []
            for row_id, text in zip(batch["row_id"], batch["text"]):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                for part in cut_pieces(data, length, gram):
                    found.append(part)
                    rows.append(np.full(len(part[0]), row_id))
            if found:
                columns = [np.concatenate(rows), *map(np.concatenate, zip(*found))]
                yield pd.DataFrame(dict(zip(["row_id", "anchor", "content", "first", "starts", "before"], columns)))

    return docs.select("row_id", "text").mapInPandas(run, PIECE_FIELDS)


def sort_columns(symbols: Iterator[np.ndarray], groups: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Per column, from the last to the first, which pieces' next ``length`` symbols occur in another piece.

    ``groups`` numbers the landmark groups of the pieces in ascending order; only
    pieces of one group are compared.
    """
    order, prefix = np.arange(len(groups)), np.zeros(len(groups) + 1, np.int32)
    opens = np.append(True, groups[1:] != groups[:-1])
    keys = groups.astype(np.int64) << 8
    for column in symbols:
        sorted_by = keys + column[order]
        if (sorted_by[1:] < sorted_by[:-1]).any():
            moved = np.argsort(sorted_by, kind="stable")
            order, sorted_by = order[moved], sorted_by[moved]
            # Neighbours share one symbol more than all that stood between them did.
            ranges = np.stack([np.append(0, moved[:-1] + 1), moved + 1], 1)
            ranges[0] = 0, 1
            least = np.minimum.reduceat(prefix, ranges.ravel())[::2]
        else:
            least = prefix[:-1]
        same = np.append(False, sorted_by[1:] == sorted_by[:-1]) & ~opens
        prefix[:-1] = np.where(same, least + 1, 0)
        long = prefix[:-1] >= length
        found = np.zeros(len(groups), bool)
        found[order] = long | np.append(long[1:], False)
        yield found


def repeated_starts(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Of distinct ``pieces (anchor, content, starts, before, data)`` the runs of starts that repeat elsewhere."""
    width = length - gram + 1  # places of a string's start before its landmark

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with tempfile.TemporaryFile() as file, tempfile.TemporaryFile() as marks:
            kept, at = [], []
            for batch in batches:
                if batch.empty:
                    continue
                table = np.full((width + length - 1, len(batch)), BLANK, np.uint8)
                for k, (data, before) in enumerate(zip(batch["data"], batch["before"])):
                    table[width - 1 - before:width - 1 - before + len(data), k] = np.frombuffer(data, np.uint8)
                at.append((file.tell(), len(batch)))
                file.write(table.data)
                kept.append(batch[["anchor", "content", "starts", "before"]])
            if not kept:
                return
            pieces = pd.concat(kept, ignore_index=True)
            by_anchor = np.argsort(pieces["anchor"].to_numpy(), kind="stable")
            pieces = pieces.iloc[by_anchor]
            anchors = pieces["anchor"].to_numpy()
            groups = np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))

            def columns() -> Iterator[np.ndarray]:
                for column in range(width + length - 2, -1, -1):
                    parts = []
                    for offset, n in at:
                        file.seek(offset + column * n)
                        parts.append(np.frombuffer(file.read(n), np.uint8))
                    yield np.concatenate(parts)[by_anchor]

            low = width - 1 - pieces["before"].to_numpy()
            high = low + pieces["starts"].to_numpy()
            column, before, ends = width + length - 1, np.zeros(len(pieces), bool), np.zeros(len(pieces), np.int64)
            for found in sort_columns(columns(), groups, length):
                column -= 1
                if column >= width:
                    continue
                found &= (low <= column) & (column < high)
                ends[found & ~before] = column + 1
                yield from runs(pieces, np.flatnonzero(before & ~found), column + 1 - low, ends - low)
                before = found
            yield from runs(pieces, np.flatnonzero(before), -low, ends - low)

    def runs(pieces: pd.DataFrame, some: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pd.DataFrame]:
        if len(some):
            yield pieces.iloc[some][["anchor", "content"]].assign(start=start[some], end=end[some])

    return pieces.mapInPandas(run, "anchor long, content long, start int, end int")


def repeated_spans(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``(row_id, start, end)``: bytes of each text covered by strings that start anywhere else too."""
    pieces = store(list_pieces(docs, length, gram), "passage-pieces")
    kinds = pieces.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_id", "first", "starts", "before")).alias("one"))
    kinds = store(kinds, "passage-kinds")
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    mixed_kinds = store(kinds.join(shared, "anchor", "left_semi"), "passage-mixed")
    held = mixed_kinds.groupBy("one.row_id").agg(F.collect_list(F.struct(
        "anchor", "content", "one.first", "one.starts", "one.before")).alias("found"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["found"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(p["anchor"], p["content"], p["starts"], p["before"],
                          data[p["first"]:p["first"] + p["starts"] + length - 1]) for p in found]
            yield pd.DataFrame(rows, columns=["anchor", "content", "starts", "before", "data"])

    tasks = max(8, -(-mixed_kinds.count() // PIECES_PER_TASK))
    data = docs.join(small_side(store(held, "passage-held"), 100_000), "row_id").select("text", "found").mapInPandas(
        fetch, "anchor long, content long, starts int, before int, data binary")
    found = store(repeated_starts(data.repartition(tasks, "anchor"), length, gram), "passage-runs")
    copied = kinds.where("copies > 1").select(
        "anchor", "content", F.lit(0).alias("start"), F.col("one.starts").alias("end"))
    return pieces.join(found.unionByName(copied), ["anchor", "content"]).select(
        "row_id", (F.col("first") + F.col("start")).alias("start"),
        (F.col("first") + F.col("end") + length - 1).alias("end"))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Remove from ``docs (doc_id, text)`` every byte of a ``length``-byte string that also starts elsewhere.

    Elsewhere is any other place of any text, the same one included; all strings are
    judged on the texts as given.  Returns per row doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept (the remaining bytes) and kept_sha256.  Null
    texts count as empty and texts shorter than ``length`` stay whole.  Repeated rows
    repeat each other.  ``docs`` is a table read from files; other columns are ignored.
    """
    rows = with_row_id(text_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                                   F.coalesce("text", F.lit("")).alias("text")))
    spans = repeated_spans(rows, length, gram).groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["spans"]):
                data = text.encode("utf-8", "surrogatepass")
                kept, at, removed, runs = [], 0, 0, 0
                for span in found if found is not None else ():
                    start, end = span["start"], span["end"]
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                        at = start
                    removed += max(end - at, 0)
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), removed, runs, kept, hashlib.sha256(kept).hexdigest()))
            made = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
                                index=batch.index)
            yield batch[["doc_id"]].astype("Int64").join(made)

    return rows.join(store(spans, "passage-spans"), "row_id", "left").select("doc_id", "text", "spans").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
