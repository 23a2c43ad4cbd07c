"""Language identification with a bidirectional gated recurrent network over bytes.

A text's UTF-8 bytes are read in short segments, forwards and backwards, by two small gated
recurrent units. Every byte gets probabilities for the languages, and their mean over the text is
the document's. The network is trained by backpropagation through time in numpy, on a bounded
sample of labelled documents; it never sees a document's label, source or number when it predicts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)
by_value(corpus.__name__)

UNKNOWN = "und"
UNITS, SEGMENT = 12, 48
#: The training sample: documents for each language, and characters taken from a random place in each.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 1_200
EPOCHS, BATCH, RATE = 4, 256, 0.01
#: Segments that go through the network together.
BLOCK = 4_096
PORTION = 2_000_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """``inputs``: what each byte adds to the two gates and the new state; ``recur``: what the state
    adds; both for either direction. ``out`` turns both states into scores of the languages."""

    languages: list[str]
    inputs: np.ndarray
    recur: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], units: int = UNITS, seed: int = 7) -> Network:
        random = np.random.default_rng(seed)
        shapes = (2, 256, 3 * units), (2, units, 3 * units), (2 * units, len(languages))
        drawn = [(random.standard_normal(shape) * 0.3).astype(np.float32) for shape in shapes]
        return cls(languages, *drawn, np.zeros(len(languages), np.float32))

    def states(self, segments: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states of both directions at every byte: an array (bytes, segments, 2 * units)."""
        rows, steps = segments.shape
        units = self.recur.shape[1]
        both = np.empty((steps, rows, 2 * units), np.float32)
        for way in (0, 1):
            state = np.zeros((rows, units), np.float32)
            for t in range(steps)[:: 1 - 2 * way]:
                given = self.inputs[way][segments[:, t]]
                gates = sigmoid(given[:, : 2 * units] + state @ self.recur[way][:, : 2 * units])
                update, reset = gates[:, :units], gates[:, units:]
                new = np.tanh(given[:, 2 * units :] + (reset * state) @ self.recur[way][:, 2 * units :])
                if keep is not None:
                    keep.append((way, t, state, update, reset, new))
                state = state + update * (new - state)
                both[t, :, way * units : (way + 1) * units] = state
        return both

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes, in the order of ``parameters``."""
        kept: list = []
        both = self.states(segments, kept)
        units, real = self.recur.shape[1], (segments.T > 0)[..., None]
        error = self.probabilities(both)
        error[:, np.arange(len(labels)), labels] -= 1
        error *= real / max(real.sum(), 1)
        back = error @ self.out.T
        inputs, recur = np.zeros_like(self.inputs), np.zeros_like(self.recur)
        flow = [np.zeros((len(labels), units), np.float32) for _ in (0, 1)]
        for way, t, state, update, reset, new in reversed(kept):
            weights = self.recur[way]
            down = flow[way] + back[t, :, way * units : (way + 1) * units]
            to_new = down * update * (1 - new**2)
            through = to_new @ weights[:, 2 * units :].T
            to_update = down * (new - state) * update * (1 - update)
            to_reset = through * state * reset * (1 - reset)
            to_gates = np.hstack([to_update, to_reset])
            recur[way][:, : 2 * units] += state.T @ to_gates
            recur[way][:, 2 * units :] += (reset * state).T @ to_new
            np.add.at(inputs[way], segments[:, t], np.hstack([to_gates, to_new]))
            flow[way] = down * (1 - update) + through * reset + to_gates @ weights[:, : 2 * units].T
        return [inputs, recur, np.einsum("tri,trj->ij", both, error), error.sum(axis=(0, 1))]

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recur, self.out, self.bias]

    def train(self, segments: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Adam over shuffled batches."""
        random, step = np.random.default_rng(seed), 0
        means = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(labels)), -(-len(labels) // BATCH)):
                step += 1
                gradients = self.gradients(segments[rows], labels[rows])
                for parameter, slope, (mean, square) in zip(self.parameters(), gradients, means, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    parameter -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities of the languages for each text; every text needs a byte."""
        segments, owners = cut(texts)
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for at in range(0, len(segments), BLOCK):
            block, owner = segments[at : at + BLOCK], owners[at : at + BLOCK]
            real = block.T > 0
            found = (self.probabilities(self.states(block)) * real[..., None]).sum(axis=0)
            np.add.at(sums, owner, found)
            np.add.at(sizes, owner, real.sum(axis=0))
        return sums / np.maximum(sizes, 1)[:, None]


def cut(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``SEGMENT``, filled up with zeros, and the text of each row."""
    raw = [text.encode("utf-8", "replace") for text in texts]
    rows = [-(-len(r) // SEGMENT) for r in raw]
    joined = b"".join([r.ljust(n * SEGMENT, b"\0") for r, n in zip(raw, rows, strict=True)])
    return np.frombuffer(joined, np.uint8).reshape(-1, SEGMENT), np.repeat(np.arange(len(texts)), rows)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no network learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Network | None:
    """Learns from at most ``sample_docs`` labelled documents of each language; None without any."""
    text = corpus.text_or_empty()
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    few = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    rows = (
        docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("lang", "doc_id", F.substr(text, start, F.lit(SAMPLE_CHARS)).alias("text"))
        .filter(F.length("text") > 0)
        .withColumn("place", F.row_number().over(few))
        .filter(F.col("place") <= sample_docs)
        .orderBy("lang", "place")
        .collect()
    )
    if not rows:
        return None
    network = Network.new(sorted({r.lang for r in rows}))
    segments, owners = cut([r.text for r in rows])
    labels = np.array([network.languages.index(r.lang) for r in rows])
    network.train(segments, labels[owners])
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score, has_letters`` of every row, from its whole text.

    A text that is null or has no letters is ``und`` with score 0, as is every text without a
    network; ``has_letters`` tells these apart. Repeated rows are judged each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def convert(batch: pa.RecordBatch) -> dict[str, list]:
        network, languages, scores, letters = shared.value, [], [], []
        for texts in corpus.portions(batch["text"], PORTION):
            lettered = [any(map(str.isalpha, text)) for text in texts]
            known = [i for i, has in enumerate(lettered) if network and has]
            own, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                found = network.predict([texts[i] for i in known])
                for i, row in zip(known, found, strict=True):
                    own[i], score[i] = network.languages[row.argmax()], min(float(row.max()), 1.0)
            languages += own
            scores += score
            letters += lettered
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores, "has_letters": letters}

    docs = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    return corpus.map_batches(docs, convert, "doc_id bigint, lang_pred string, score double, has_letters boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network trained on the same table."""
    docs = corpus.table(spark, root, "documents")
    return identify(docs, train(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
