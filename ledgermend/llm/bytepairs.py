"""Byte-level BPE: exact token ids of whole texts in linear time, and back.

Merging pairs step by step takes more than linear time.  Here a text is covered
from left to right with the longest tokens that an Aho-Corasick automaton finds.
Two neighbours may stand only if no merge would have crossed their border, which
a table of compatible pairs tells; where they may not, a shorter token is tried,
or the last one is taken back.  The only covering whose neighbours all fit is
the one that merging gives.  Decoding cuts each id's bytes out of one array by
a table of offsets.

Whole texts are handled, word by word; words met before come from a cache.  A
null text counts as empty.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from ledgermend.llm.common import text_batches

# White space as the vocabulary's split rule understands it, in all scripts.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the space before it, or white space up to there: the split rule never joins two of these.
WORDS = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# That rule: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character, all Unicode versions agree on what is a letter or digit.
SETTLED = "\u0530"
CACHED_WORDS = 300_000
CACHED_LENGTH = 64  # longer words are rarely met again
CACHED_PIECES = 200_000
CACHED_PAIRS = 200_000
DECODED_IDS = 1_000_000  # ids that decoding holds at a time


def read_byte_tokenizer(path: str | None = None) -> str:
    """The JSON text of the tokenizer; ``path`` defaults to the byte vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class BytePairs:
    """Encoder and decoder of one vocabulary.

    Tokens are numbered by rank: the single bytes first, then each merge's
    result in the order of the merges.
    """

    def __init__(self, spec: str):
        given = json.loads(spec)
        model, split = given["model"], given["pre_tokenizer"]
        if given["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in given["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.rule = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        letters = sorted(self.rule.alphabet())
        # Printable bytes stand for themselves; the other bytes' letters follow in the same order.
        own = {ord(c) for c in letters if ord(c) < 256}
        code = dict(zip(map(ord, letters), map(chr, sorted(own) + sorted(set(range(256)) - own))))
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        names = letters + [a + b for a, b in merges]
        rank = {name: r for r, name in enumerate(names)}
        if len(rank) < len(names):
            raise ValueError("two merges give the same token")
        self.single = len(letters)
        self.parts = [(r, r) for r in range(self.single)] + [(rank[a], rank[b]) for a, b in merges]
        self.merged = {pair: r for r, pair in enumerate(self.parts) if r >= self.single}
        self.length = list(map(len, names))
        self.widest = max(self.length)
        self.fits = lru_cache(CACHED_PAIRS)(self.border_holds)
        # A token whose own letters merge differently never appears.
        usable = [r < self.single or self.border_holds(*self.parts[r], r) for r in range(len(names))]
        self.shorter = [next((rank[n[:k]] for k in range(len(n) - 1, 0, -1) if usable[rank.get(n[:k], r)]
                              and n[:k] in rank), -1) for r, n in enumerate(names)]
        self.automaton = ahocorasick.Automaton()
        for name, r in rank.items():
            if usable[r]:
                self.automaton.add_word(name.translate(code), r)
        self.automaton.make_automaton()
        self.coded = [model["vocab"][name].to_bytes(4, "little") for name in names]
        self.known_pieces = lru_cache(CACHED_PIECES)(self.encode_piece)

        self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in given["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.cache: dict[str, bytes] = {}

        # For decoding: all tokens' bytes in one array, with the offsets of each id.
        by_id = {i: name.translate(code).encode("latin-1") for name, i in model["vocab"].items()}
        by_id |= {t["id"]: t["content"].encode() for t in given["added_tokens"]}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum(list(map(len, tokens))), [0]])
        self.offsets[-1] = self.offsets[-2]  # unknown ids: nothing
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def border_holds(self, left: int, right: int, limit: int = 1 << 62) -> bool:
        """Whether no merge before ``limit`` crosses the border between two tokens.

        Undoes the merges beside the border, latest first, and looks at each
        state for an earlier one across it.  Of equal merges the left one goes first.
        """
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if max(left, right) < self.single:
                return True
            if left > right:
                limit, left = left, self.parts[left][1]
            else:
                limit, right = right + 1, self.parts[right][0]

    def cover(self, piece: str) -> list[int]:
        """The ranks of one piece's tokens; ``piece`` has a character for each byte."""
        size, length, shorter, fits = len(piece), self.length, self.shorter, self.fits
        # Each byte is a token, so the first match found from a place also starts there.
        longest = self.automaton.iter_long
        closed = set()  # places where no token may end
        at, found, token = 0, [], next(longest(piece[:self.widest]))[1]
        while True:
            end = at + length[token]
            if end not in closed and (not found or fits(found[-1], token)):
                found.append(token)
                at = end
                if at == size:
                    return found
                token = next(longest(piece[at:at + self.widest]))[1]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:  # nothing fits behind the last token: take it back and end none here again
                closed.add(at)
                token = found.pop()
                at -= length[token]

    def encode_piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1")
        return b"".join([self.coded[r] for r in self.cover(letters)])

    def encode_word(self, word: str) -> bytes:
        if max(word) < SETTLED:
            pieces = PIECES.findall(word)
        else:  # the library's own rule knows all scripts as the vocabulary does
            pieces = [word[a:b] for _, (a, b) in self.rule.pre_tokenize_str(word)]
        return b"".join(map(self.known_pieces, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if not self.added:
            return self._encode_plain(text)
        return b"".join(self.added.get(part) or self._encode_plain(part) for part in self.marks.split(text))

    def _encode_plain(self, text: str) -> bytes:
        known, out = self.cache, []
        for word in WORDS.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= CACHED_LENGTH:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts whose ids lie between neighbouring ``bounds``; bytes that are no UTF-8 become U+FFFD."""
        last = len(self.offsets) - 2
        ids = np.where((ids >= 0) & (ids < last), ids, last)
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        data = bytearray()
        for at in range(0, len(ids), DECODED_IDS):
            some = sizes[at:at + DECODED_IDS]
            ends = np.cumsum(some)
            data += self.bytes[np.repeat(starts[at:at + DECODED_IDS] - ends + some, some) + np.arange(ends[-1])].tobytes()
        cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def byte_pairs(spec: str) -> BytePairs:
    """The worker's encoder, kept between tasks."""
    return BytePairs(spec)


def encode_texts(df: DataFrame, text: str = "text", out: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """``df`` with the token ids of its whole ``text`` as ``out``, an ``array<int>``.

    The ids equal those of the ``tokenizers`` library without special tokens
    added; a special token's name inside a text is that token.  An own
    column ``out`` is replaced.  Every row is handled by itself.
    """
    spec = read_byte_tokenizer(tokenizer)
    df = text_batches(df.drop(out))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(spec)
        for batch in batches:
            found = [coder.encode(t or "") for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, out])

    return df.mapInArrow(encode, _with_field(df, out, "array<int>"))


def decode_tokens(df: DataFrame, ids: str = "token_ids", out: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """``df`` with the text behind its token ids as ``out`` (null ids: empty); replaces an own ``out``."""
    spec = read_byte_tokenizer(tokenizer)
    df = text_batches(df.drop(out))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(spec)
        for batch in batches:
            lists = batch.column(ids).fill_null([])
            values = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            texts = pa.array(coder.decode(values, bounds.astype(np.int64)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, out])

    return df.mapInArrow(decode, _with_field(df, out, "string"))


def _with_field(df: DataFrame, name: str, kind: str):
    return df.limit(0).selectExpr("*", f"CAST(NULL AS {kind}) AS `{name}`").schema
