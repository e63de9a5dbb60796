"""Token ids of texts with a public tokenizer file, word by word.

A tokenizer that splits texts before white space gives a word the same ids
wherever it stands. So the different words of many texts are encoded once, and
each worker remembers them in flat arrays, at a place that the word's hash gives. New words of plain letters are
encoded many at a time, as one row of words; all others on their own.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.words import SPACES, span_hashes, text_bytes

#: Separators beyond ASCII's white space: texts with these are encoded whole.
_UNUSUAL = r"[\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{2064}\x{3000}\x{feff}]"
#: Stands for a space in the pieces of ``sentencepiece``.
PIECE_SPACE = "\u2581"
#: Places for words that a worker remembers, and the most bytes and ids that such a word has.
SLOT_BITS, LONGEST, MOST_IDS = 21, 40, 8
#: Words encoded as one row, and texts handed to the tokenizer at once.
_ROW_WORDS, _AT_ONCE = 1000, 20_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?")] = True


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file of that name in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _marks_after_letters(data: np.ndarray) -> np.ndarray:
    """Where a comma or full stop follows a letter of the Latin-1 range; it is a piece apart from that letter."""
    at = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    before, second = data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    accented = (second == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)  # but for the signs of times and division
    out = np.zeros(len(data), bool)
    out[at[_IS_LETTER[before] | accented]] = True
    return out


@dataclass(frozen=True)
class EncodedTexts:
    """``ids`` of all texts in a row; ``lengths`` has the ids of each word.

    ``ends_sentence`` tells of each word whether a full stop, exclamation or
    question mark ends it. The words of text i are those from ``bounds[i]`` to
    ``bounds[i + 1]``. White space before a word belongs to it; commas and full
    stops after it count as a word.
    """

    ids: np.ndarray
    lengths: np.ndarray
    ends_sentence: np.ndarray
    bounds: np.ndarray

    def closed(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids with ``end_id`` after each text, and how many each text has with it."""
        ends = np.r_[0, np.cumsum(self.lengths)][self.bounds]
        return np.insert(self.ids, ends[1:], end_id), np.diff(ends) + 1


def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and the length of each."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


class WordEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens; their strings are ordinary text."""

    def __init__(self, path: str):
        slots, kind = 1 << SLOT_BITS, np.uint16 if self.load(path) <= 1 << 16 else np.uint32
        self.hashes, self.sizes = np.zeros(slots, np.uint64), np.zeros(slots, np.uint8)
        self.ids = np.zeros((slots, MOST_IDS), kind)

    def load(self, path: str) -> int:
        """Reads the tokenizer and returns the size of its vocabulary."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        return self.tokenizer.get_vocab_size()

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of any words in a row, and how many each has."""
        found = []
        for i in range(0, len(words), _AT_ONCE):
            found += [x.ids for x in self.tokenizer.encode_batch_fast(words[i : i + _AT_ONCE], add_special_tokens=False)]
        return _joined(found)

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that are a space and letters, from texts made of many of them."""
        parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for i in range(0, len(words), _ROW_WORDS):
            row = words[i : i + _ROW_WORDS]
            found = self.tokenizer.encode("".join(row), add_special_tokens=False)
            sizes = np.bincount(found.word_ids)
            if len(sizes) == len(row):
                parts.append((np.array(found.ids, np.uint32), sizes))
            else:  # a letter that the tokenizer takes for something else
                parts.append(self.encode_pieces(row))
        return np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row of ids, and for each of some different words where its ids start there and how many it has."""
        plain = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(zero_copy_only=False)
        order, count = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)], int(plain.sum())
        words = words.take(pa.array(order))
        parts = self.encode_plain(words[:count].to_pylist()), self.encode_pieces(words[count:].to_pylist())
        ids, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        sizes, starts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        sizes[order], starts[order] = lengths, np.cumsum(lengths) - lengths
        return ids, starts, sizes

    def look_up(self, words: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; new words take the places of older ones."""
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        known = (self.hashes[slot] == hashes) & (hashes != 0)
        lengths, starts = self.sizes[slot].astype(np.int64), slot * MOST_IDS
        unknown = np.flatnonzero(~known)
        coded = words.take(pa.array(unknown)).dictionary_encode()
        which = coded.indices.to_numpy()
        new, first, sizes = self._encode_new(coded.dictionary)
        lengths[unknown], starts[unknown] = sizes[which], first[which]
        at = np.arange(int(lengths.sum()))
        at += np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        old = np.repeat(known, lengths)
        ids = np.empty(len(at), np.uint32)
        ids[old], ids[~old] = self.ids.reshape(-1)[at[old]], new[at[~old]]
        short = unknown[(hashes[unknown] != 0) & (lengths[unknown] <= MOST_IDS)]
        self.hashes[slot[short]] = hashes[short]
        short = short[self.hashes[slot[short]] == hashes[short]]  # one of those that share a place
        self.sizes[slot[short]] = lengths[short]
        for i in range(MOST_IDS):
            longer = short[lengths[short] > i]
            self.ids[slot[longer], i] = new[starts[longer] + i]
        return ids, lengths

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Where texts may be cut into words: before white space, and between a letter and a comma or full stop."""
        opens = _IS_SPACE[data]
        opens[1:] &= ~opens[:-1]
        return opens | _marks_after_letters(data)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """All texts of an array; a null text has no words."""
        data, text_bounds = text_bytes(texts)
        opens = self.word_starts(data)
        opens[text_bounds[:-1][np.diff(text_bounds) > 0]] = True
        for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _UNUSUAL), False)):
            opens[text_bounds[i] + 1 : text_bounds[i + 1]] = False
        places = np.flatnonzero(opens)
        ends = np.r_[places[1:], len(data)][: len(places)]
        words = pa.LargeStringArray.from_buffers(
            len(places), pa.py_buffer(np.r_[places, len(data)].astype(np.int64)), pa.py_buffer(data)
        )
        hashes = span_hashes(data, places, ends)
        hashes[ends - places > LONGEST] = 0  # not to be remembered
        ids, lengths = self.look_up(words, hashes)
        return EncodedTexts(ids, lengths, _ENDS_SENTENCE[data[ends - 1]], np.searchsorted(places, text_bounds))


class SentencePieceEncoder(WordEncoder):
    """Encodes texts that begin with a space as ``sentencepiece`` does without it, since it puts a space first itself.

    Words are cut before spaces only. That gives the ids of whole texts as long
    as no piece of the vocabulary has a space after another character.
    """

    def load(self, path: str) -> int:
        self.tokenizer = SentencePieceProcessor(model_file=path)
        size = self.tokenizer.get_piece_size()
        self.spaces_lead = not any(PIECE_SPACE in self.tokenizer.id_to_piece(i).lstrip(PIECE_SPACE) for i in range(size))
        return size

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        opens = _IS_SPACE[data]
        opens[1:] &= ~opens[:-1]
        return opens & (data == ord(" ")) & self.spaces_lead

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        space = [self.tokenizer.piece_to_id(PIECE_SPACE)]
        return _joined([x or space for x in self.tokenizer.encode([word[1:] for word in words], num_threads=1)])

    encode_plain = encode_pieces


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return WordEncoder(path)
