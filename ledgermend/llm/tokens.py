"""Word-wise tokenization with a compact store of known words: few are encoded twice by a worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ledgermend.llm.hashing import SpanHashes

# The split rule of the word-end vocabulary: contractions, letter runs, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# Ids of known words that a worker holds; a word takes about 25 bytes in all.
KNOWN_IDS = 8_000_000
WORDS_PER_CALL = 1_000


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of the tokenizer; ``path`` defaults to the word vocabulary in TOKENIZER_DIR.

    It is read where the job is built and shipped with the tasks, so executors
    need no file of their own.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes whole texts with a vocabulary whose tokens never span white space.

    Such a text's ids are the ids of its words in order.  Known words are found by
    a 64-bit hash, all words of many texts at once.  New ones go through the
    tokenizer's own normalizer; those it splits are put together from their parts,
    and the others go through its model, many in one call, and are told apart by
    the word-end mark of their last token.
    """

    def __init__(self, spec: str):
        # One tokenizer with two ways to prepare text: vocabularies are large.
        self.model = Tokenizer.from_str(spec)
        self.whole = self.model.normalizer, self.model.pre_tokenizer
        self.cut = normalizers.Sequence([]), pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        vocabulary = self.model.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.blank_id, self.end_id = vocabulary["<|startoftext|>"], vocabulary["<|endoftext|>"]
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget_words()
        added = [re.escape(token.content) for token in self.model.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)", re.I)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers.

        A text that names an added token goes through the whole tokenizer,
        which finds such names before it looks for words.
        """
        whole = {at: self._encode_whole(text) for at, text in enumerate(texts) if self.added.search(text)}
        if whole:
            rest = iter(self.encode([text for at, text in enumerate(texts) if at not in whole]))
            return [whole[at] if at in whole else next(rest) for at in range(len(texts))]
        self._make_room()
        return self._encode_known(texts)

    def _encode_known(self, texts: list[str]) -> list[bytes]:
        ids, sizes, words = self._look_up(texts)
        stops = 4 * np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(words))]
        coded = ids.tobytes()
        return [coded[start:stop] for start, stop in zip(stops.tolist(), stops[1:].tolist())]

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, how many each word has, and how many words each text has.

        Words are cut at ASCII white space only.  One without ids of its own (a
        blank of another script) counts as ``blank_id``.
        """
        self._make_room()
        ids, sizes, words = self._look_up(texts)
        blank = np.flatnonzero(sizes == 0)
        ids = np.insert(ids, (np.cumsum(sizes) - sizes)[blank], self.blank_id)
        sizes[blank] = 1
        return ids.astype(np.int64), sizes, words

    def forget_words(self) -> None:
        """Start over with no known word; the last hash of all stands for none."""
        self.known = np.array([2 ** 64 - 1], np.uint64)
        self.first, self.sizes = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self.ids = np.zeros(0, "<u2" if self.size <= 1 << 16 else "<u4")

    def _make_room(self) -> None:
        if len(self.ids) > KNOWN_IDS:
            self.forget_words()

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, ids per word and words per text, encoding the words that are new."""
        rows = [text.encode("utf-8", "surrogatepass") for text in texts]
        whole = b"\n".join([*rows, b""])
        data = np.frombuffer(whole, np.uint8)
        blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13))])
        starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
        words = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(row) + 1 for row in rows)])))
        hashes, one, kind = np.unique(SpanHashes(data)(starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(self.known[np.searchsorted(self.known, hashes)] != hashes)
        if len(new):
            spans = zip(starts[one[new]].tolist(), ends[one[new]].tolist())
            self._learn(hashes[new], [whole[start:end].decode("utf-8", "surrogatepass") for start, end in spans])
        at = np.searchsorted(self.known, hashes)[kind]
        sizes = self.sizes[at].astype(np.int64)
        stops = np.cumsum(sizes)
        places = np.arange(stops[-1] if len(stops) else 0) + np.repeat(self.first[at] - (stops - sizes), sizes)
        return self.ids[places].astype("<u4"), sizes, words

    def _remember(self, hashes: np.ndarray, coded: list[bytes]) -> None:
        """Add words with their ids; ``hashes`` are sorted and not known yet."""
        place = np.searchsorted(self.known, hashes)
        sizes = np.array(list(map(len, coded)), np.int64) // 4
        self.known = np.insert(self.known, place, hashes)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), "<u4").astype(self.ids.dtype)])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode and remember ``words``, all different, with their sorted ``hashes``."""
        plain = [at for at, word in enumerate(words) if word.isalpha() or word.isprintable() and len(word.split()) == 1]
        coded = {at: self._encode_whole(words[at]) for at in set(range(len(words))).difference(plain)}
        normal = self.whole[0].normalize_str(" ".join(words[at] for at in plain)).split(" ") if plain else []
        parts = {at: [word] if word.isalpha() else PIECES.findall(word) for at, word in zip(plain, normal)}
        single = [at for at in plain if parts[at] == [words[at]]]
        self.model.normalizer, self.model.pre_tokenizer = self.cut
        for first in range(0, len(single), WORDS_PER_CALL):
            some = single[first:first + WORDS_PER_CALL]
            ids = np.array(self.model.encode(" ".join(words[at] for at in some), add_special_tokens=False).ids, "<u4")
            bounds = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            found = ids.tobytes()
            coded.update((at, found[start:stop]) for at, start, stop in zip(some, bounds, bounds[1:]))
        done = sorted(coded)
        self._remember(hashes[done], [coded[at] for at in done])
        split = [at for at in plain if at not in coded]
        if split:
            self._remember(hashes[split], self._encode_known([" ".join(parts[at]) for at in split]))

    def _encode_whole(self, text: str) -> bytes:
        self.model.normalizer, self.model.pre_tokenizer = self.whole
        return self._bytes(self.model.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(spec)
