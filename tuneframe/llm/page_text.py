"""Main text of web pages by a recurrent network over their blocks.

A page is a sequence of text blocks. A bidirectional long short-term memory reads
a vector for each block, made of the tags around it and of its hashed words, and
decides for every block with the whole page in view whether it belongs to the
article. The network is trained in numpy on a bounded sample of pages, whose own
layout and many invented ones teach it how menus, notices, adverts, forms and
comments are marked.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import bound_batches, slices
from .page_blocks import Block, cut

# Names of elements, classes and ids that usually mark the article or the rest
# of a page. They label the training pages; the network also sees other names.
ARTICLE = "article main content post entry story body text blog news".split()
REST = (
    "nav navigation navbar menu header masthead footer copyright sidebar aside widget notice cookie consent banner alert popup "
    "modal ad ads advert advertisement sponsor sponsored promo promotion form login signup search newsletter subscribe comments "
    "comment reply discussion disqus respond share social related recommended breadcrumb breadcrumbs pagination toolbar button"
).split()
PLAIN = "html body div section span p h h1 h2 h3 h4 h5 h6 ul ol li table tr td blockquote pre dl dt dd figure figcaption b i a".split()
KNOWN = {name: k for k, name in enumerate(dict.fromkeys(ARTICLE + REST + PLAIN))}
OTHER_NAMES, WORDS = 16, 32
SIZE = len(KNOWN) + OTHER_NAMES + WORDS + 5
CELLS_AT_ONCE = 60_000  # blocks that the network reads at once, with the padding of shorter pages
EXCERPT = 60  # blocks of a page that one training step reads
RIGHTS = ("©", "(c)", "copyright")


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """(block, feature): names around the block, hashed words, length, links, rights."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    words_at = len(KNOWN) + OTHER_NAMES
    for row, block in zip(out, blocks):
        for name in block.names:
            row[KNOWN.get(name, -1) if name in KNOWN else len(KNOWN) + zlib.crc32(name.encode()) % OTHER_NAMES] = 1
        words = block.text.split()
        codes = np.array([hash_word(word) for word in words]) % WORDS
        row[words_at:words_at + WORDS] = np.bincount(codes, minlength=WORDS) / len(words)
        row[-5:] = np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?:;\"'", words[0].lower().startswith(RIGHTS), 1
    return out


def hash_word(word: str) -> int:
    return zlib.crc32(word.encode())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Memory:
    """One long short-term memory layer; gates in the order i, f, o, g."""

    inputs: np.ndarray
    state: np.ndarray

    @classmethod
    def random(cls, hidden: int, rng: np.random.Generator) -> Memory:
        return cls(rng.normal(0, 0.2, (SIZE, 4 * hidden)).astype(np.float32),
                   rng.normal(0, 0.3, (hidden, 4 * hidden)).astype(np.float32))

    def run(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (step, page, hidden) for vectors (step, page, feature). A page
        past its end has all-zero vectors, at which the memory stays empty."""
        h = len(self.state)
        given = x @ self.inputs
        there = x[:, :, -1:]
        cell = last = np.zeros((x.shape[1], h), np.float32)
        out = np.zeros((len(x), x.shape[1], h), np.float32)
        for t in range(len(x)):
            gates = given[t] + last @ self.state
            ifo, g = _sigmoid(gates[:, :3 * h]), np.tanh(gates[:, 3 * h:])
            i, f, o = ifo[:, :h], ifo[:, h:2 * h], ifo[:, 2 * h:]
            before, cell = cell, (f * cell + i * g) * there[t]
            squashed = np.tanh(cell)
            if trace is not None:
                trace.append((i, f, o, g, before, squashed, last))
            last = out[t] = o * squashed
        return out

    def gradients(self, x: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to_inputs, to_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        back = back_cell = np.zeros_like(wanted[0])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, squashed, last = trace[t]
            back = back + wanted[t]
            back_cell = (back_cell + back * o * (1 - squashed ** 2)) * x[t, :, -1:]
            gates = np.concatenate([back_cell * g * i * (1 - i), back_cell * before * f * (1 - f),
                                    back * squashed * o * (1 - o), back_cell * i * (1 - g * g)], axis=1)
            to_inputs += x[t].T @ gates
            to_state += last.T @ gates
            back, back_cell = gates @ self.state.T, back_cell * f
        return to_inputs, to_state


@dataclass
class Labeller:
    forward: Memory
    backward: Memory
    output: np.ndarray

    def chances(self, x: np.ndarray) -> np.ndarray:
        """(step, page): probability that a block belongs to the article."""
        both = np.concatenate([self.forward.run(x), self.backward.run(x[::-1])[::-1]], axis=2)
        return _sigmoid(both @ self.output[:-1] + self.output[-1])


def _stack(pages: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
    for k, page in enumerate(pages):
        out[:len(page), k] = page
    return out


_REST = frozenset(REST)


def article_labels(blocks: list[Block]) -> np.ndarray:
    """Labels of a real page for training: inside nothing that marks the rest of a
    page, in no run of links, and no rights line."""
    links = np.array([b.linked > 0.9 for b in blocks] + [False])
    menu = links[:-1] & (links[1:] | np.concatenate([[False], links[:-2]]))
    return np.array([_REST.isdisjoint(b.names) and not m and not b.text.lower().startswith(RIGHTS) for b, m in zip(blocks, menu)], np.float32)


def invented_page(texts: list[str], rng: random.Random) -> tuple[list[Block], list[bool]]:
    """A page in a layout of its own, with labels: an article, and parts around it
    and sometimes inside it that are marked in one of many ways, or not at all."""
    blocks: list[Block] = []
    labels: list[bool] = []

    def part(names: tuple[str, ...], inner: tuple[str, ...], label: bool, long: float, count: int) -> None:
        for _ in range(count):
            words = rng.choice(texts).split()
            size = len(words) if rng.random() < long else rng.randint(1, 12)
            own = inner if rng.random() < 0.9 or "a" in inner else (rng.choice(["h1", "h2", "h3", "li", "blockquote"]),)
            blocks.append(Block(" ".join(words[:size]), frozenset((*names, *own)), float("a" in inner)))
            labels.append(label)

    outer = ("html", "body", *rng.choice([(), ("div",), ("div", "wrapper"), ("div", "container", "page")]))
    mark = rng.choice([("article",), ("main",), ("main", "article"), ("div", rng.choice(ARTICLE)), ("div", "id", rng.choice(ARTICLE)), ("div",), ()])
    tag = ["div", "section", "aside", "ul", "p", "form", "nav", "header", "footer"]

    def rest(around: tuple[str, ...] = ()) -> None:
        kind = rng.random()
        if kind < 0.2 and not around:  # a menu without a name
            part((*outer, *rng.choice([(), ("div",)])), rng.choice([("ul", "li", "a"), ("p", "a"), ("a",)]), False, 0, rng.randint(2, 9))
        elif kind < 0.45 and not around:  # a rights line without a name
            part((*outer, *rng.choice([(), ("div",)])), rng.choice([(), ("p",), ("div",), ("small",)]), False, 0.2, 1)
            blocks[-1] = blocks[-1]._replace(text=f"{rng.choice(['©', '© 2020', '(c)', 'Copyright', 'Copyright ©'])} {blocks[-1].text}")
        else:
            name = rng.choice(REST)
            names = (*outer, *around, *((name,) if rng.random() < 0.3 else (rng.choice(tag), name)))
            prose = rng.random() < 0.4
            inner = rng.choice([("p",), ("div", "p"), ("section", "p"), ()]) if prose else rng.choice([("ul", "li", "a"), ("p",), ("div",), ("span",), ()])
            part(names, inner, False, 0.7 * prose, rng.randint(1, 8))

    for _ in range(rng.randint(0, 3)):
        rest()
    for _ in range(rng.randint(1, 3)):
        part((*outer, *mark), rng.choice([("p",), ("div", "p"), ("section", "p"), ()]), True, 0.7, rng.randint(1, 8))
        if rng.random() < 0.3:
            rest(mark)
    for _ in range(rng.randint(0, 3)):
        rest()
    return blocks, labels


def _excerpt(blocks: list[Block], labels: Iterable[float], rng: random.Random) -> tuple[np.ndarray, np.ndarray]:
    start = rng.randint(0, max(0, len(blocks) - EXCERPT))
    return block_vectors(blocks[start:start + EXCERPT]), np.asarray(labels, np.float32)[start:start + EXCERPT]


def fit(pages: list[str], hidden: int = 12, updates: int = 500, batch: int = 48, rate: float = 0.02, seed: int = 5) -> Labeller:
    """Train on the blocks of sample pages and on layouts invented from them."""
    rng, choose = np.random.default_rng(seed), random.Random(seed)
    real = [blocks for blocks in map(cut, pages) if blocks]
    texts = sorted({block.text for blocks in real for block in blocks}) or ["a"]
    made = [invented_page(texts, choose) for _ in range(max(1500, len(real)))]
    examples = [_excerpt(blocks, labels, choose) for blocks, labels in [*((blocks, article_labels(blocks)) for blocks in real), *made]]
    model = Labeller(Memory.random(hidden, rng), Memory.random(hidden, rng), np.zeros(2 * hidden + 1, np.float32))
    weights = [model.forward.inputs, model.forward.state, model.backward.inputs, model.backward.state, model.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, updates + 1):
        chosen = [examples[i] for i in rng.integers(0, len(examples), batch)]
        x = _stack([vectors for vectors, _ in chosen])
        truth = np.zeros(x.shape[:2], np.float32)
        for k, (_, labels) in enumerate(chosen):
            truth[:len(labels), k] = labels
        trace_ahead: list = []
        trace_behind: list = []
        ahead = model.forward.run(x, trace_ahead)
        both = np.concatenate([ahead, model.backward.run(x[::-1], trace_behind)[::-1]], axis=2)
        error = (_sigmoid(both @ model.output[:-1] + model.output[-1]) - truth) * x[:, :, -1] / x[:, :, -1].sum()
        down = error[:, :, None] * model.output[:-1]
        found = [*model.forward.gradients(x, trace_ahead, down[:, :, :hidden]),
                 *model.backward.gradients(x[::-1], trace_behind, down[::-1, :, hidden:]),
                 np.append(np.einsum("tb,tbh->h", error, both), error.sum())]
        pace = rate * min(1.0, step / 20) * (1 - 0.95 * step / updates)
        for w, g, m, v in zip(weights, found, means, squares):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def article_texts(model: Labeller, pages: list[str]) -> list[str]:
    """The article blocks of each page, one per line."""
    cuts = [cut(page) for page in pages]
    out = [""] * len(pages)
    full = sorted((k for k, blocks in enumerate(cuts) if blocks), key=lambda k: -len(cuts[k]))
    while full:
        # The first page is the longest, and the others are padded to it.
        part, full = full[:max(1, CELLS_AT_ONCE // len(cuts[full[0]]))], full[max(1, CELLS_AT_ONCE // len(cuts[full[0]])):]
        chances = model.chances(_stack([block_vectors(cuts[k]) for k in part]))
        for column, k in enumerate(part):
            out[k] = "\n".join(b.text for b, chance in zip(cuts[k], chances[:, column]) if chance > 0.5)
    return out


def train(pages: DataFrame, most_pages: int = 400, most_chars: int = 20_000) -> Labeller:
    """Fit on a fixed pseudo-random choice of `most_pages` pages, of each its first
    `most_chars` characters. Extraction reads pages whole."""
    named = pages.where(F.col("html").isNotNull()).select(F.xxhash64("html").alias("name"), F.left("html", F.lit(most_chars)).alias("html"))
    # First the names alone: a top list of whole rows would come from every task.
    names = [row.name for row in named.select("name").distinct().orderBy("name").limit(most_pages).collect()]
    chosen = named.where(F.col("name") <= (names[-1] if names else 0)).groupBy("name").agg(F.min("html").alias("html"))
    return fit([row.html for row in chosen.orderBy("name").collect()])


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """(page_id, url, text), one row per row of `pages` (page_id, url, html).

    A null or empty page, or one without an article, has the text ''."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = article_texts(model, [page or "" for page in part.column("html").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    bound_batches(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
