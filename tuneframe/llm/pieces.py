"""SentencePiece encoding and decoding of whole columns with numpy.

Blanks only stand at the start of a piece, so a text can be cut before every
word and each distinct word is segmented once. Many words advance together, one
character at a time, along the best path through the pieces that end there
(Viterbi): hashes of the substrings are looked up among the sorted piece keys,
and the start of the best last piece is stored for every end.

A unigram model's best path has the largest sum of scores. A byte-pair model's
scores are merge priorities, whose sum says nothing; its path is the only one on
which every two neighbouring pieces are what merging their text would give, so
there a piece may follow another only if that holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .arrow_text import bound_batches, mix, powers, slices, text_bytes

BLANK = "▁"
BASE = 0x9E3779B97F4A7C15
NONE = -1
WORDS_KEPT = 400_000  # segmented words that a worker remembers
CELLS = 4_000_000  # characters times piece lengths of the words that advance together
SLOT_BITS = 20  # leading bits of a text hash that tell where to look for it


@dataclass
class PieceModel:
    """The pieces of a model file as arrays; `keys` are sorted text hashes."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    merges: bool
    dummy_prefix: bool
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)
    slots: np.ndarray = field(init=False)
    usable: np.ndarray = field(init=False)
    longest: int = field(init=False)
    order: np.ndarray = field(init=False)
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)
    surfaces: tuple[np.ndarray, np.ndarray] = field(init=False)

    def prepare(self, normal: np.ndarray) -> PieceModel:
        listed = np.flatnonzero(normal)
        self.longest = max([len(self.pieces[i]) for i in listed], default=1)
        self.hash_powers = powers(BASE, self.longest + 1)
        found = np.array([_text_key(self.pieces[i]) for i in listed], np.uint64)
        by_key = np.argsort(found)
        # One more key, so that a place behind the last one can be looked at too.
        self.keys = np.append(found[by_key], np.uint64(0))
        self.ids = np.append(listed[by_key], NONE).astype(np.int32)
        begins = np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)
        self.slots = np.searchsorted(found[by_key], begins).astype(np.int32)
        self.most_in_slot = int(np.diff(self.slots, append=len(listed)).max())
        self.hashes = np.zeros(len(self.pieces), np.uint64)
        self.hashes[listed] = found
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        self.usable = normal.copy()
        if self.merges:
            self._merge_tree(listed)
        raw = [piece.replace(BLANK, " ").encode() for piece in self.pieces]
        for value, i in enumerate(self.byte_ids):
            if i >= 0:
                raw[i] = bytes([value])
        for i in np.flatnonzero(~normal):
            if i not in self.byte_ids:
                raw[i] = " ⁇ ".encode() if i == self.unknown else b""
        sizes = np.array([len(r) for r in raw], np.int64)
        self.surfaces = (np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))
        return self

    def _merge_tree(self, listed: np.ndarray) -> None:
        """For each piece its rank among the merges and the two it is made of.

        Single characters are there from the start (rank -1). A piece that
        merging its own characters does not give is never used."""
        _, rank = np.unique(-self.scores, return_inverse=True)
        self.rank = rank.astype(np.int64)
        known = {self.pieces[i]: int(i) for i in listed}
        self.order = np.full(len(self.pieces), -1, np.int64)
        self.left, self.right = (np.full(len(self.pieces), NONE, np.int32) for _ in range(2))
        for text, i in known.items():
            parts, last = list(text), None
            while len(parts) > 1:
                pairs = [(int(rank[known[a + b]]), k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in known]
                if not pairs:
                    break
                _, k = min(pairs)
                last = parts[k:k + 2]
                parts[k:k + 2] = ["".join(last)]
            self.usable[i] = len(parts) == 1
            if last and len(parts) == 1:
                self.order[i] = rank[i]
                self.left[i], self.right[i] = (known.get(part, NONE) for part in last)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these text hashes, NONE where there is none."""
        at = self.slots[hashes >> np.uint64(64 - SLOT_BITS)]
        found = np.where(self.keys[at] == hashes, self.ids[at], NONE)
        for _ in range(1, self.most_in_slot):
            at = np.minimum(at + 1, len(self.keys) - 1)
            found = np.where(self.keys[at] == hashes, self.ids[at], found)
        return found


def _text_key(text: str) -> int:
    key = 0
    for char in text:
        key = (key * BASE + int(_char_codes(np.array([ord(char)], np.uint64))[0])) % (1 << 64)
    return key


def _char_codes(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + np.uint64(1))


def load_model(path: str) -> PieceModel:
    """Read a `.model` file. Models that rewrite text first are refused, since
    their decoded text could not equal the source."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("models with text normalisation are not supported")
    kinds = np.array([piece.type for piece in proto.pieces])
    byte_ids = np.full(256, NONE, np.int32)
    for i in np.flatnonzero(kinds == proto.SentencePiece.BYTE):
        byte_ids[int(proto.pieces[i].piece[1:-1], 16)] = i
    model = PieceModel([p.piece for p in proto.pieces], np.array([p.score for p in proto.pieces], np.float32), byte_ids,
                       proto.trainer_spec.unk_id, proto.trainer_spec.model_type == proto.trainer_spec.BPE,
                       proto.normalizer_spec.add_dummy_prefix)
    return model.prepare(kinds == proto.SentencePiece.NORMAL)


def _may_follow(model: PieceModel, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether merging the joined text of two pieces gives these two again.

    The merges inside both pieces are undone, the latest first. A merge across
    the border that has priority over the one undone would have come before it.
    Characters that are no pieces (NONE) never merge."""
    good = np.ones(len(one), bool)
    limit = np.full(len(one), np.iinfo(np.int64).max)
    rank = model.rank
    open_ = np.flatnonzero((one != NONE) & (two != NONE))
    one, two = one.copy(), two.copy()
    while len(open_):
        a, b = one[open_], two[open_]
        with np.errstate(over="ignore"):
            joined = np.where(model.lengths[a] + model.lengths[b] <= model.longest, model.find(
                model.hashes[a] * model.hash_powers[model.lengths[b]] + model.hashes[b]), NONE)
        crossed = (joined != NONE) & (rank[joined] < limit[open_])
        good[open_[crossed]] = False
        first, second = model.order[a], model.order[b]
        undo_first = first > second
        more = ~crossed & (np.maximum(first, second) >= 0)
        limit[open_] = np.where(undo_first, first, second + 1)
        one[open_] = np.where(undo_first, model.right[a], a)
        two[open_] = np.where(undo_first, b, model.left[b])
        more &= (one[open_] != NONE) & (two[open_] != NONE)
        open_ = open_[more]
    return good


def _segment(model: PieceModel, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best paths for words (one a column of `chars`, the longest first).

    Returns for every end in a word the last piece of the best path to it (NONE
    for a character that is no piece) and where that piece starts."""
    length, count = chars.shape
    codes = _char_codes(chars)
    last = np.full((length + 1, count), NONE, np.int32)
    start = np.zeros((length + 1, count), np.int32)
    total = np.zeros((length + 1, count), np.float64)
    least = float(model.scores[model.ids[:-1]].min()) - 10 if len(model.ids) > 1 else -10.0
    going = np.searchsorted(-lengths, -np.arange(length + 1), side="right")  # words that reach each end
    for end in range(1, length + 1):
        active = going[end]
        words = np.arange(active)
        sizes = np.arange(min(model.longest, end), 0, -1)  # of equal paths, the longest last piece wins
        with np.errstate(over="ignore"):
            terms = codes[end - sizes, :active] * model.hash_powers[sizes - 1][:, None]
            hashes = np.cumsum(terms[::-1], axis=0, dtype=np.uint64)[::-1]
        options = model.find(hashes)
        options[~model.usable[options]] = NONE
        possible = options != NONE
        possible[-1] = True  # one character can always stand alone
        if model.merges:
            if sizes[0] == end:
                possible[1:, possible[0]] = False  # all text so far is one piece
            row, word = np.nonzero(possible)
            begin = end - sizes[row]
            fits = np.ones(len(row), bool)
            inner = begin > 0
            fits[inner] = _may_follow(model, last[begin[inner], word[inner]], options[row[inner], word[inner]])
            value = np.zeros(options.shape, bool)
            value[row, word] = fits
        else:
            value = np.where(possible, total[end - sizes, :active] + np.where(options != NONE, model.scores[options], least), -np.inf)
        best = value.argmax(axis=0)
        last[end, :active], start[end, :active] = options[best, words], end - sizes[best]
        total[end, :active] = value[best, words]
    return last, start


def _spell(model: PieceModel, char: str) -> list[int]:
    """Ids of a character that is no piece: its bytes, if the model has them."""
    ids = [int(model.byte_ids[value]) for value in char.encode()]
    return ids if min(ids) >= 0 else [model.unknown]


def _read_paths(model: PieceModel, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words, their numbers) along the best paths, read from the ends."""
    last, start = _segment(model, chars, lengths)
    word, end = np.arange(len(lengths)), lengths
    steps = []
    while len(word):
        piece = last[end, word]
        # A character that is no piece is noted as a negative number.
        steps.append((word, np.where(piece != NONE, piece, -1 - chars[end - 1, word].astype(np.int64))))
        end = start[end, word]
        word, end = word[end > 0], end[end > 0]
    words, found = (np.concatenate(part) for part in zip(*steps[::-1]))
    by_word = np.argsort(words, kind="stable")
    words, found = words[by_word], found[by_word]
    unknown = found < 0
    odd, which = np.unique(-1 - found[unknown], return_inverse=True)
    spelled = [_spell(model, chr(char)) for char in odd]
    found[unknown] = len(model.pieces) + which
    flat = np.concatenate([np.arange(len(model.pieces)), *spelled]).astype(np.int32)
    sizes = np.concatenate([np.ones(len(model.pieces), np.int64), np.array([len(ids) for ids in spelled], np.int64)])
    ids, sizes = gather(flat, np.concatenate([[0], np.cumsum(sizes)]), found)
    return ids, np.bincount(words, sizes, len(lengths)).astype(np.int64)


def segment_words(model: PieceModel, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words, the longest first, with the piece ids of all and their numbers."""
    words = sorted(words, key=len, reverse=True)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ids, sizes, at = [], [], 0
    while at < len(words):
        longest = int(lengths[at])
        part = slice(at, at + max(1, CELLS // (longest * min(longest, model.longest))))
        inside = np.arange(longest) < lengths[part, None]
        chars = np.zeros(inside.shape, np.uint32)
        chars[inside] = np.frombuffer("".join(words[part]).encode("utf-32-le"), np.uint32)
        chars[chars == ord(" ")] = ord(BLANK)
        found = _read_paths(model, np.ascontiguousarray(chars.T), lengths[part])
        ids.append(found[0])
        sizes.append(found[1])
        at = part.stop
    return words, np.concatenate(ids), np.concatenate(sizes)


class Encoder:
    """Encodes texts, remembering the words it has segmented."""

    def __init__(self, model: PieceModel):
        self.model = model
        # White space that no piece contains always stands alone.
        self._alone = np.zeros(256, bool)
        self._alone[[ord(c) for c in "\n\r\t" if not any(c in piece for piece in model.pieces)]] = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        words, ids, sizes = segment_words(self.model, words)
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts, blanks before them included, and the offsets
        of each text's words."""
        data, offsets = text_bytes(pc.replace_substring(texts, BLANK, " "))
        if self.model.dummy_prefix:
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], ord(" "))
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        blank, alone = data == ord(" "), self._alone[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (blank[1:] & ~blank[:-1]) | alone[1:] | alone[:-1]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        # The same bytes as an array of words, without a copy.
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return words.dictionary_encode(), np.searchsorted(bounds, offsets)

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets); null and empty texts have none."""
        words, offsets = self._split(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        distinct = words.dictionary.to_pylist()
        if len(self._known) > WORDS_KEPT:
            self._forget()
        missing = [word for word in distinct if word not in self._known]
        if missing:
            self._learn(missing)
        place = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        ids, sizes = gather(self._ids, self._ends, place[words.indices.to_numpy()])
        return ids, np.concatenate([[0], np.cumsum(sizes)])[offsets]


def gather(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array one after another, and their sizes."""
    sizes = offsets[rows + 1] - offsets[rows]
    shift = np.repeat(offsets[rows] - (np.cumsum(sizes) - sizes), sizes)
    return flat[shift + np.arange(len(shift))], sizes


def decode(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets) for the ids of several texts."""
    data, sizes = gather(*model.surfaces, ids)
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    if not model.dummy_prefix or not len(data):
        return data, ends
    # The blank put before each text is taken away again.
    begins = ends[:-1][ends[1:] > ends[:-1]]
    begins = begins[data[begins] == 32]
    kept = np.ones(len(data), bool)
    kept[begins] = False
    return data[kept], ends - np.searchsorted(begins, ends)


_ENCODERS: dict[str, Encoder] = {}


def _worker_encoder(name: str, model: PieceModel) -> Encoder:
    """One encoder per worker process and model, kept from task to task."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(model)
    return _ENCODERS[name]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, exact), one row per row of `docs`.

    `docs` has doc_id and text. A null or empty text has no tokens. `exact` says
    that decoding the ids gives the text again; it is false only for a text that
    holds U+2581, which these models cannot tell from a blank, or characters
    that the model has neither pieces nor bytes for."""
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(load_model(model_path))  # the vocabulary, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        encoder = _worker_encoder(model_path, model)
        for part in slices(batches, "text", 2_000_000):
            ids, offsets = encoder.encode(part.column("text"))
            source, source_ends = text_bytes(part.column("text"))
            again, ends = decode(model, ids, offsets)
            exact = np.array([np.array_equal(source[a:b], again[c:d]) for a, b, c, d in zip(
                source_ends[:-1], source_ends[1:], ends[:-1], ends[1:])], bool)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)), pa.array(exact)],
                ["doc_id", "n_tokens", "token_ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids array<int>, exact boolean")
