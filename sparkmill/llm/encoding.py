"""Token ids of whole text columns by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

from sparkmill.llm.words import Texts

MOST_WORDS = 3_000_000
SIGNS = "".join(chr(b) for b in range(33, 127) if not chr(b).isalnum())


class Encoder:
    """Encodes each distinct word once and puts texts together from that.

    This gives the tokenizer's own ids for every tokenizer that splits text at white space before it merges
    anything, as byte-level and word-end BPE do: what stands before a space never changes what follows it.
    Up to ``MOST_WORDS`` words stay in memory, as numbers; then the store starts anew.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaced = self.one(" a") != self.one("a")
        self.lower = self.one("A") == self.one("a")
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.leads = np.array([t.startswith("Ġ") for t in tokens])
        self.closes = np.array([t.endswith("</w>") for t in tokens])
        self.clear()

    def one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def clear(self) -> None:
        self.known, self.begins = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.counts, self.pool = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte ranges to encode by themselves, and each text's first: words, with the white space before them
        if it counts. Nothing is cut between other Unicode white space and a space, which may be one token."""
        if not self.spaced:
            return texts.starts, texts.ends, texts.word_offsets
        ends, data = texts.ends, texts.bytes
        last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
        whole = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3)) | (
            (last >= 0x1C) & (last <= 0x1F))
        filled = np.diff(texts.offsets) > 0
        ends = np.sort(np.concatenate([ends[~whole], texts.offsets[1:][filled]]))
        ends = ends[np.append(ends[1:] > ends[:-1], True)[:len(ends)]]
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        return starts, ends, np.searchsorted(starts, texts.offsets)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (one more entry than texts)."""
        starts, ends, firsts = self.pieces(texts)
        words, example, which = np.unique(texts.hashes(starts, ends, self.lower), return_index=True, return_inverse=True)
        if len(self.known) + len(words) > MOST_WORDS:
            self.clear()
        place = np.searchsorted(self.known, words)
        new = np.ones(len(words), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != words
        if new.any():
            self.learn(texts, words[new], starts[example[new]], ends[example[new]], place[new])
            place = np.searchsorted(self.known, words)
        begins, counts = self.begins[place][which], self.counts[place][which]
        sums = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.repeat(begins - sums[:-1], counts) + np.arange(sums[-1])]
        return ids, sums[firsts]

    def learn(self, texts: Texts, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, place: np.ndarray) -> None:
        data = texts.bytes.tobytes()
        strings = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        parts = np.array([self.parts(x) for x in strings])
        begins, counts = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        pools, known = [self.pool], len(self.pool)
        for chosen in (np.flatnonzero(parts), np.flatnonzero(parts == 0)):
            for k in range(0, len(chosen), 1000):
                some = chosen[k:k + 1000]
                ids, sizes = self.encode_words([strings[i] for i in some], parts[some])
                begins[some], counts[some] = known + np.cumsum(sizes) - sizes, sizes
                pools.append(ids)
                known += len(ids)
        self.pool = np.concatenate(pools)
        self.known = np.insert(self.known, place, words)
        self.begins, self.counts = np.insert(self.begins, place, begins), np.insert(self.counts, place, counts)

    def parts(self, word: str) -> int:
        """How many tokens at least mark a bound of this word when it is encoded together with others; 0 if it has
        to be encoded alone. Where spaces count, a word begins with a token that has its only space. Else letters
        end with a closing token, and so do the signs after them."""
        if self.spaced:
            return int(word[0] == " " and len(word) > 1 and not word[1].isspace())
        letters = word.rstrip(SIGNS)
        return 1 + (len(letters) < len(word)) if letters.isalpha() else 0

    def encode_words(self, strings: list[str], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and how many each has. Encoding words together is faster; it is right if
        there are no more bounds than ``parts`` tells, since no word can have fewer."""
        if parts.all():
            text = "".join(strings) if self.spaced else " ".join(strings)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            bounds = np.flatnonzero(self.leads[ids] if self.spaced else self.closes[ids])
            if len(bounds) == parts.sum():
                ends = np.append(bounds[1:], len(ids)) if self.spaced else bounds[np.cumsum(parts) - 1] + 1
                return ids, np.diff(ends, prepend=0)
        found = [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return np.array([i for x in found for i in x], dtype=np.uint32), np.array([len(x) for x in found], dtype=np.int64)


@lru_cache(maxsize=1)
def encoder_of_stage(path: str, stage: int) -> Encoder:
    return Encoder(path)


def encoder(path: str) -> Encoder:
    """The encoder of this worker process, which keeps the words it knows from task to task of one stage."""
    return encoder_of_stage(path, TaskContext.get().stageId())


def with_end(ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of each text."""
    return (np.insert(ids, begins[1:], end_id).astype("<u4"), begins + np.arange(len(begins)))
