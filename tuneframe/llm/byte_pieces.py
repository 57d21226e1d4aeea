"""Token ids of whole text columns with a byte-level tokenizer of the
`tokenizers` library.

Such a tokenizer cuts a text into words before it merges bytes, by the pattern
of letters, digits, signs and white space. Some of those cuts can be told from
two or three bytes: in front of a space that a visible character follows, on both
sides of a single line break between words, and between a letter or digit and a
sign. The texts of an Arrow batch are cut there too, and only the distinct
pieces go through the library; the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .arrow_text import text_bytes

# Pieces whose ids a worker remembers; beyond this number it starts again.
MOST_REMEMBERED = 1_000_000

_BYTES = np.arange(256)
_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
# First bytes of characters that are certainly no white space. Some characters
# that begin with C2, E1, E2 or E3 are, so no cut is made in front of those.
_VISIBLE = _VISIBLE_ASCII | ((_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3]))
_WORD = np.array([chr(b).isalnum() and b < 0x80 for b in _BYTES])
_SIGN = _VISIBLE_ASCII & ~_WORD & (_BYTES != ord("'"))  # an apostrophe may join what follows
_LAST_LATIN = "ɏ"


def _byte_letters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: itself
    if it prints, else the next one from 256 on."""
    prints = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = [b for b in range(256) if b not in prints]
    return {b: b for b in prints} | {b: 256 + k for k, b in enumerate(rest)}


_LETTERS = _byte_letters()


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A tokenizer file, read once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a piece may begin at each byte."""
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        visible = _VISIBLE[data]
        cut[:-1] = (before == 0x20) & visible[1:]
        breaks = (here == 0x0A) & _VISIBLE_ASCII[before]
        cut[1:] |= breaks | (_WORD[before] & _SIGN[here])
        cut[2:] |= breaks[:-1] & visible[2:]
    return cut


def _is_word(piece: str) -> bool:
    """Whether a piece is one word of Latin letters, with or without a space."""
    word = piece[1:] if piece[:1] == " " else piece
    return word.isalpha() and max(word) <= _LAST_LATIN


class PieceEncoder:
    """Encodes text columns and remembers the ids of the pieces it has seen."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        # One word needs no cutting, so it goes straight to the merges.
        words = [piece for piece in pieces if _is_word(piece)]
        rest = [piece for piece in pieces if not _is_word(piece)]
        merge = self._tokenizer.model.tokenize
        encoded = [[token.id for token in merge(word.encode().decode("latin-1").translate(_LETTERS))] for word in words]
        encoded += [e.ids for e in self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        known = len(self._places)
        self._places.update(zip(words + rest, range(known, known + len(pieces))))
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])

    def _whole(self, texts: pa.Array) -> np.ndarray:
        """Texts that hold one of the tokenizer's added tokens, which may span cuts."""
        found = np.zeros(len(texts), bool)
        for token in self._added:
            found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets of each text's ids); null counts as empty."""
        data, offsets = text_bytes(texts)
        cut = np.append(_cuts(data), True)
        for text in np.flatnonzero(self._whole(texts)):
            cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        # The same bytes as an array of pieces, without a copy.
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._places) + len(distinct) > MOST_REMEMBERED:
            self._forget()
        new = [piece for piece in distinct if piece not in self._places]
        if new:
            self._learn(new)
        places = np.fromiter(map(self._places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts = self._starts[places]
        lengths = self._starts[places + 1] - starts
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        return self._ids[ranges(starts, lengths)], ends[np.searchsorted(bounds, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this worker; it lives as long as the worker."""
    return PieceEncoder(path)
