"""Token ids of texts, word by word, for tokenizers whose tokens never span white space.

Each distinct word is encoded once. A batch's words are told apart by 64-bit
hashes and its ids are put together from a table, so the cost of a text lies in
the words that were not met before.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm import words as W

#: Encoded words that one Python worker keeps, about 40 bytes each.
KNOWN_WORDS = 1_000_000
#: New words that are encoded as one text.
JOINED_WORDS = 1000

_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

_encoders: dict[str, WordEncoder] = {}


class Table:
    """Ids of words by hash: the hashes in order, and where each word's ids lie."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray):
        self.hashes, self.counts, self.ids = hashes, counts, ids
        self.starts = np.cumsum(counts) - counts

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the words at ``rows``, joined."""
        counts = self.counts[rows]
        return self.ids[np.repeat(self.starts[rows], counts) + W.ragged(counts)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash and whether it is there."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, (self.hashes[at] == hashes) if len(self.hashes) else np.zeros(len(hashes), bool)

    def plus(self, other: Table) -> Table:
        """Both tables' words; they have none in common."""
        both = Table(np.concatenate([self.hashes, other.hashes]), np.concatenate([self.counts, other.counts]), np.concatenate([self.ids, other.ids]))
        order = np.argsort(both.hashes)
        return Table(both.hashes[order], both.counts[order], both.gather(order))


class WordEncoder:
    """Encodes the distinct words of each batch that are not known yet."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.folds_case = ids("AbC") == ids("abc")
        self.cuts_marks = ids("ab.") == ids("ab") + ids(".") and ids("ab ab") == ids("ab") * 2
        self.known = Table(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, "<u4"))

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """The worker process's encoder of a file, with some of the words it has met so far."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _whole(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _of_letters(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words of letters, encoded as one text that is cut up where a token ends a word."""
        ids = self._whole([" ".join(words)])[0]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        # Another number of ends means that the tokenizer cuts some of these words.
        return np.split(ids, ends[:-1]) if len(ends) == len(words) else self._whole(words)

    def _learned(self, hashes: np.ndarray, words: list[str]) -> Table:
        plain = [w.isalpha() and (w.isascii() or unicodedata.normalize("NFC", w).lower().isalpha()) for w in words]
        letters = np.flatnonzero(plain)
        order = np.concatenate([letters, np.flatnonzero(~np.array(plain, bool))])
        found: list[np.ndarray] = []
        for i in range(0, len(letters), JOINED_WORDS):
            found += self._of_letters([words[k] for k in letters[i : i + JOINED_WORDS]])
        found += self._whole([words[k] for k in order[len(letters) :]])
        table = Table(hashes[order], np.array([len(x) for x in found], np.int64), np.concatenate(found))
        back = np.argsort(order)
        return Table(hashes, table.counts[back], table.gather(back))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Little-endian 32-bit ids of the texts data[bounds[i]:bounds[i + 1]]."""
        raw = data.tobytes()
        folded = data
        if self.folds_case and not any(token in raw.lower() for token in self.special):
            # A letter before a combining mark keeps its case, since both may become one character.
            alone = np.append(data[1:] < 128, True)
            folded = np.where(alone, W._LOWER[data], data)
        cuts = np.zeros(0, np.int64)
        if self.cuts_marks:
            cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        words = W.split_words(folded, np.union1d(bounds, cuts))
        firsts = np.searchsorted(words.starts, bounds)
        distinct, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at, there = self.known.find(distinct)
        if not there.all():
            new = sample[~there]
            texts = [raw[a:b].decode() for a, b in zip(words.starts[new].tolist(), words.ends[new].tolist())]
            learned = self._learned(distinct[~there], texts)
            if len(self.known.hashes) > KNOWN_WORDS:
                kept = at[there]
                self.known = Table(self.known.hashes[kept], self.known.counts[kept], self.known.gather(kept))
            self.known = self.known.plus(learned)
            at, _ = self.known.find(distinct)
        rows = at[which]
        ids = self.known.gather(rows).tobytes()
        ends = 4 * np.append(0, np.cumsum(self.known.counts[rows]))[firsts]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
        """Rows [first, last) of a text column and their ids, a few MB of text at a time."""
        for first, last, data, bounds in W.text_chunks(column, 4 * W.CHUNK_BYTES):
            yield first, last, self.encode(data, bounds)
