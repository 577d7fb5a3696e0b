"""A text quality classifier: a byte-level convolutional network, trained and run with numpy.

Filters four bytes wide slide over the whole text.  In overlapping chunks of
512 bytes each filter's strongest answer is taken; over the chunks these are
averaged and maximised, and a logistic unit combines them into one
probability.  A filter's answer to four bytes is the sum of two table look-ups,
one for each pair of bytes, so scoring a text is a few look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import slices

SLICE_BYTES = 1 << 20
WIDTH, FILTERS = 4, 8
#: Chunks are two steps long and begin at every step, so they overlap by half.
STEP = 256
#: The bounded sample that training takes: labelled texts per class, and the bytes of the longest.
SAMPLE_TEXTS, SAMPLE_BYTES = 600, 20_000
ROUNDS, RATE = 60, 0.05


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x FILTERS: what each byte at each place adds
    weights: np.ndarray  # of the filters' means over the chunks, then of their maxima
    bias: float

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Per filter, what the first and the last two of four bytes add, by their number as a pair."""
        pairs = self.filters[0::2, :, None, :] + self.filters[1::2, None, :, :]
        tables = pairs.reshape(2, 65536, -1).transpose(0, 2, 1).astype(np.float32)
        return np.ascontiguousarray(tables[0]), np.ascontiguousarray(tables[1])


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array of bytes, each filled up with zeros to whole steps and one more, and where they start.

    A zero byte adds nothing to any filter.
    """
    steps = np.array([-(-len(t) // STEP) + 1 for t in texts])
    data = b"".join([t.ljust(n * STEP, b"\0") for t, n in zip(texts, steps.tolist())])
    return np.frombuffer(data, np.uint8), np.cumsum(steps) - steps


def answers(data: np.ndarray, starts: np.ndarray, tables: tuple[np.ndarray, np.ndarray], where: bool = False):
    """The strongest answer of each filter in each step, and with ``where`` its place in the data.

    The last step of a text is filling and answers 0, whatever text comes next.
    """
    pairs = np.zeros(len(data), np.intp)
    pairs[:-1] = data[:-1].astype(np.intp) << 8 | data[1:]
    best = np.empty((len(data) // STEP, len(tables[0])), np.float32)
    places = np.empty(best.shape, np.int64) if where else None
    for f, (front, back) in enumerate(zip(*tables)):
        out = front.take(pairs, mode="clip")
        out[:-2] += back.take(pairs[2:], mode="clip")
        out = out.reshape(-1, STEP)
        if where:
            places[:, f] = out.argmax(axis=1) + np.arange(len(out)) * STEP
        best[:, f] = out.max(axis=1)
    best[np.append(starts[1:], len(best)) - 1] = 0
    return (best, places) if where else best


def pooled(best: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk values (the greater of two steps, squashed), and per text their means and maxima.

    The last step of a text is filling and begins no chunk.
    """
    chunks = np.tanh(np.maximum(best[:-1], best[1:]))
    ends = np.append(starts[1:], len(best)) - 1
    inside = np.ones(len(chunks), bool)
    inside[ends[:-1]] = False
    chunks = chunks[inside]
    first = starts - np.arange(len(starts))
    sizes = ends - starts
    return chunks, np.hstack([np.add.reduceat(chunks, first, axis=0) / sizes[:, None],
                              np.maximum.reduceat(chunks, first, axis=0)])


def score(network: Network, texts: list[bytes], tables: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The probability of label 1 for each text; an empty text is one chunk of zeros."""
    data, starts = laid_out([t or b"\0" for t in texts])
    features = pooled(answers(data, starts, tables or network.tables()), starts)[1]
    return 1 / (1 + np.exp(-(features @ network.weights + network.bias)))


def train(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit filters and weights together by gradient descent (Adam) on the logistic loss, classes weighing alike.

    Without any text every score is 0.5; with texts of one class only there is
    nothing to tell apart, which is an error.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), rng.normal(0, 0.3, 2 * FILTERS), 0.0)
    net.filters[:, 0] = 0
    if not texts:
        return Network(net.filters, np.zeros(2 * FILTERS), 0.0)
    if labels.min() == labels.max():
        raise ValueError("texts of both classes are needed")
    data, starts = laid_out([t or b"\0" for t in texts])
    padded = np.append(data, np.zeros(WIDTH, np.uint8))
    sizes = np.append(starts[1:], len(data) // STEP) - 1 - starts
    owner = np.repeat(np.arange(len(texts)), sizes)
    step = np.arange(len(owner)) + owner  # the step at which each chunk begins
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    parts = [net.filters, net.weights, np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    column = np.arange(FILTERS)
    for turn in range(1, ROUNDS + 1):
        best, places = answers(data, starts, net.tables(), where=True)
        chunks, features = pooled(best, starts)
        error = (1 / (1 + np.exp(-(features @ parts[1] + parts[2][0]))) - labels) * share
        # The mean passes a text's error to all its chunks, the maximum to the first that attains it.
        back = (error / sizes)[owner, None] * parts[1][:FILTERS]
        top = chunks == features[owner, FILTERS:].astype(chunks.dtype)
        back += error[owner, None] * parts[1][FILTERS:] * top / np.maximum(
            1, np.add.reduceat(top, starts - np.arange(len(starts)), axis=0, dtype=np.int64))[owner]
        back *= 1 - chunks**2
        place = places[step[:, None] + (best[step] < best[step + 1]), column]
        slopes = [np.zeros_like(net.filters), features.T @ error + 1e-4 * parts[1], np.array([error.sum()])]
        for i in range(WIDTH):
            np.add.at(slopes[0][i], (padded[place + i], column), back)
        slopes[0][:, 0] = 0
        for p, g, (m, v) in zip(parts, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    return Network(parts[0], parts[1], float(parts[2][0]))


def training_sample(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[bytes], np.ndarray]:
    """Up to ``SAMPLE_TEXTS`` labelled texts per class, chosen by a hash of their ids.

    A longer text gives a stretch of ``SAMPLE_BYTES`` from a place chosen by
    hash.  Only the few chosen ids meet the texts, so the corpus isn't
    shuffled, and of rows that share an id one text is taken.
    """
    chosen = None
    for value in (0, 1):
        some = (labels.where((F.col(label) == value) & F.col("doc_id").isNotNull()).select("doc_id", F.lit(value).alias("y"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS))
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most 2 * SAMPLE_TEXTS rows of two numbers.
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.octet_length(text) - SAMPLE_BYTES, F.lit(0)) + 1) + 1
    stretch = F.substring(text, start.cast("int"), F.lit(SAMPLE_BYTES))
    rows = (docs.select("doc_id", stretch.alias("text")).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "y").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["y"]))
    return [bytes(r["text"]) for r in rows], np.array([r["y"] for r in rows], np.int64)


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """Per row of ``docs``: doc_id and score, the probability that the text deserves label 1.

    Null texts are scored as empty ones.  Repeated rows and null ids stay;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.tables()
        for part in slices(batches, SLICE_BYTES):
            values = score(network, part.column("text").to_pylist(), tables)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.astype(np.float64))],
                                             names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
