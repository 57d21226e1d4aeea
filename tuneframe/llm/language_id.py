"""Language identification with a bidirectional gated recurrent network.

The network reads the UTF-8 bytes of a text in both directions and gives every
byte a probability for each language; a document's probabilities are the mean
over its bytes. Long texts are read in overlapping windows of equal length, so
whole texts are labelled in bounded memory. Training (backpropagation through
time with Adam, in numpy) uses a bounded sample of labelled excerpts; labelling
runs on all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .arrow_text import bound_batches, slices, text_bytes
from .extra_columns import carries_extra_columns

UNKNOWN = "und"
OUTSIDE = 256  # the input before the first and after the last byte
WINDOW = 64
WINDOWS_AT_ONCE = 2048


@dataclass
class Direction:
    """Weights of one gated recurrent layer; gates in the order z, r, n.

    `inputs` has one column per byte value; the biases are part of it."""

    inputs: np.ndarray
    state: np.ndarray

    @classmethod
    def random(cls, hidden: int, rng: np.random.Generator) -> Direction:
        return cls(rng.normal(0, 0.3, (3 * hidden, 257)).astype(np.float32),
                   rng.normal(0, 0.5 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32))

    def run(self, data: np.ndarray) -> np.ndarray:
        """States (step, hidden, sequence) for bytes (step, sequence)."""
        return self._steps(data, None)

    def _steps(self, data: np.ndarray, trace: list | None) -> np.ndarray:
        h = self.state.shape[1]
        out = np.empty((len(data), h, data.shape[1]), np.float32)
        last = np.zeros((h, data.shape[1]), np.float32)
        for t, column in enumerate(data):
            gates = self.inputs.take(column, axis=1, mode="clip")
            carried = self.state @ last
            # Sigmoid through tanh, which numpy has a fast version of.
            zr = gates[:2 * h]
            zr += carried[:2 * h]
            zr *= 0.5
            np.tanh(zr, out=zr)
            zr += 1
            zr *= 0.5
            z, r, n = zr[:h], zr[h:], gates[2 * h:]
            n += r * carried[2 * h:]
            np.tanh(n, out=n)
            if trace is not None:
                trace.append((z, r, n, carried[2 * h:], last))
            last = np.subtract(last, n, out=out[t])
            last *= z
            last += n
        return out

    def train(self, data: np.ndarray) -> tuple[np.ndarray, list]:
        trace: list = []
        return self._steps(data, trace), trace

    def gradients(self, data: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of (inputs, state) from those of the states."""
        h = self.state.shape[1]
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        back = np.zeros_like(wanted[0])
        for t in range(len(data) - 1, -1, -1):
            z, r, n, carried, last = trace[t]
            back = back + wanted[t]
            into_n = back * (1 - z) * (1 - n * n)
            into_z = back * (last - n) * z * (1 - z)
            into_r = into_n * carried * r * (1 - r)
            gates = np.concatenate([into_z, into_r, into_n])
            through = np.concatenate([into_z, into_r, into_n * r])
            for row in range(3 * h):
                inputs[row] += np.bincount(data[t], gates[row], 257)
            state += through @ last.T
            back = back * z + self.state.T @ through
        return inputs, state


@dataclass
class Model:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * hidden + 1), the last column a bias

    def logits(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        h = ahead.shape[1]
        return self.output[:, :h] @ ahead + self.output[:, h:-1] @ behind + self.output[:, -1:]

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (step, language, sequence) for bytes (step, sequence)."""
        return softmax(self.logits(self.forward.run(data), self.backward.run(data[::-1])[::-1]))


def softmax(logits: np.ndarray) -> np.ndarray:
    np.exp(logits - logits.max(axis=1, keepdims=True), out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def sample_excerpts(labelled: DataFrame, per_language: int, most: int) -> list[tuple[str, str]]:
    """(language, excerpt) pairs: a fixed pseudo-random choice of at most
    `per_language` documents of every language, and of one place in each document.
    With so many languages that this makes more than `most`, each has fewer."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.char_length("text") - WINDOW, F.lit(1)))
    cut = known.select("lang", F.xxhash64("doc_id", "text").alias("order"),
                       F.substr("text", (place + 1).cast("int"), F.lit(WINDOW)).alias("excerpt"))
    share = F.floor(most / F.count("*").over(Window.partitionBy(F.lit(0))))  # a row for each language
    sizes = known.groupBy("lang").count().withColumn("wanted", F.greatest(F.lit(1), F.least(F.lit(per_language), share)))
    # `order` is evenly spread, so the first documents of a language lie in a known
    # part of its range. Only about twice as many as wanted are sent to be ranked.
    place_in_order = F.col("order") / 2.0 ** 64 + 0.5
    # The sample brings a row of every language to the driver anyway, so their sizes fit a broadcast.
    likely = cut.join(F.broadcast(sizes), "lang").where(place_in_order * F.col("count") < 2 * F.col("wanted") + 50)
    chosen = likely.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))).where(F.col("rank") <= F.col("wanted"))
    return sorted((row.lang, row.excerpt) for row in chosen.select("lang", "excerpt").collect())


def fit(excerpts: list[tuple[str, str]], hidden: int = 10, updates: int = 320, batch: int = 192, rate: float = 0.02,
        seed: int = 7) -> Model:
    """Train on labelled excerpts; every byte carries its excerpt's language."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in excerpts})
    if not languages:
        languages = [UNKNOWN]
    model = Model(languages, Direction.random(hidden, rng), Direction.random(hidden, rng),
                  np.zeros((len(languages), 2 * hidden + 1), np.float32))
    if len(languages) < 2:
        return model
    data = np.full((len(excerpts), WINDOW), OUTSIDE, np.int64)
    for row, (_, text) in enumerate(excerpts):
        raw = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        # Some excerpts are cut short, so that short texts are known too.
        raw = raw[:WINDOW if row % 4 else int(rng.integers(4, WINDOW + 1))]
        data[row, :len(raw)] = raw
    truth = np.array([languages.index(lang) for lang, _ in excerpts])
    groups = [np.flatnonzero(truth == k) for k in range(len(languages))]
    weights = [model.forward.inputs, model.forward.state, model.backward.inputs, model.backward.state, model.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, updates + 1):
        rows = np.concatenate([rng.choice(g, max(1, batch // len(groups))) for g in groups])
        x = np.ascontiguousarray(data[rows].T)
        ahead, trace_ahead = model.forward.train(x)
        behind, trace_behind = model.backward.train(x[::-1])
        behind = behind[::-1]
        error = softmax(model.logits(ahead, behind))
        error[:, truth[rows], np.arange(len(rows))] -= 1
        inside = (x != OUTSIDE)[:, None, :]
        error *= inside / max(1, inside.sum())
        to_output = np.concatenate([np.einsum("tcb,thb->ch", error, ahead), np.einsum("tcb,thb->ch", error, behind),
                                    error.sum(axis=(0, 2))[:, None]], axis=1)
        down = model.output[:, :-1].T @ error
        found = [*model.forward.gradients(x, trace_ahead, down[:, :hidden]),
                 *model.backward.gradients(x[::-1], trace_behind, down[::-1, hidden:]), to_output]
        scale = min(1.0, 1.0 / max(1e-9, float(np.sqrt(sum((g * g).sum() for g in found)))))
        pace = rate * min(1.0, step / 20) * (1 - 0.95 * step / updates)
        for w, g, m, v in zip(weights, found, means, squares):
            g = g * scale
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return model


def document_probabilities(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(text, language): mean probability over all bytes of each text."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(sizes)), count)
    place = (np.arange(len(doc)) - (np.cumsum(count) - count)[doc]) * WINDOW
    # The last window of a text of at least one window ends with the text; the
    # bytes that it shares with the window before count only once.
    begin = np.maximum(0, np.minimum(place, sizes[doc] - WINDOW))
    skip, long = place - begin, np.minimum(WINDOW, sizes[doc] - begin)
    total = np.zeros((len(sizes), len(model.languages)))
    steps = np.arange(WINDOW)[:, None]
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    for at in range(0, len(doc), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        read = padded[steps + (offsets[doc[part]] + begin[part])].astype(np.int64)
        outside = steps >= long[part]
        if outside.any():
            read[outside] = OUTSIDE
        chances = model.positions(read)
        counted = ~outside & (steps >= skip[part])
        if not counted.all():
            chances *= counted[:, None, :]
        sums = chances.sum(axis=0, dtype=np.float64)
        for language in range(len(sums)):
            total[:, language] += np.bincount(doc[part], sums[language], len(sizes))
    return total / np.maximum(sizes, 1)[:, None]


def _label(model: Model, keep: list[str]):
    names = np.array(model.languages, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            chances = document_probabilities(model, *text_bytes(part.column("text")))
            best = chances.argmax(axis=1)
            known = part.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            score = np.where(known, np.clip(chances[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in keep), pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                 pa.array(score)], [*keep, "lang_pred", "score"])
    return run


@carries_extra_columns
def in_known_language(docs: DataFrame, model: Model, least_score: float) -> DataFrame:
    """The rows of `docs` whose text the model takes for one of its languages with
    at least this score."""
    found = predict(docs, model, tuple(docs.columns))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select(*docs.columns)


def predict(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` with lang_pred and score, one row per row of `docs`.

    Only `text` is looked at. A null text, or one without a letter, is `und` with
    score 0. `score` is the mean probability of the predicted language over all
    bytes."""
    bound_batches(docs.sparkSession)
    kept = docs.select(*keep)
    fields = [*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    return docs.select(*dict.fromkeys([*keep, "text"]), lettered).mapInArrow(_label(model, list(keep)), StructType(fields))


def train(labelled: DataFrame, per_language: int = 1500, most: int = 96_000) -> Model:
    """Fit a model on a bounded sample of `labelled` (doc_id, text, lang).

    Without labelled text the model knows no language and predicts `und`."""
    return fit(sample_excerpts(labelled, per_language, most))
