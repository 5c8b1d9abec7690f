"""Score the quality of documents by attention over their passages.

A document is a bag of passages of which only the bag has a label. Every passage
is encoded, a gated attention layer weighs the passages, and the document's score
follows from the weighted sum of their encodings. So a page of good prose with a
block of junk is told from junk throughout.

A passage is described by how often byte pairs occur in it (hashed), and by how
many of its words are new in it. The layers are trained together from document
labels on a bounded sample of labelled documents; every document is scored.

Odd input: a null or wordless text is a single passage without content and gets
the score learned for such. Labels that are null are not learned from; of several
labels or texts of one id, one is. Without labelled texts of both kinds there is nothing
to tell documents apart by: all score 0.5 and are kept. A column ``score`` of the input gives way.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import Block, blocks, ranges, set_columns, small_batches

PASSAGE_WORDS = 80
PAIR_CODES = 240
FEATURES = PAIR_CODES + 4
ENCODING = 24
ATTENTION = 16
#: Labelled documents to learn from, at most: about half as many of either label are drawn by a hash of their id.
SAMPLE = 4000

_PAIR_TABLE = np.random.default_rng(5).integers(0, PAIR_CODES, 1 << 16).astype(np.int64)


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(features, offsets): one row for each passage; those of text i are offsets[i] up to offsets[i + 1]."""
    n_words = np.diff(block.word_offsets)
    counts = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    n = int(offsets[-1])
    out = np.zeros((n, FEATURES), np.float32)
    if not len(block.word_starts):
        return out, offsets
    text_of_word = np.repeat(np.arange(block.n_texts), n_words)
    passage = offsets[text_of_word] + (np.arange(len(text_of_word)) - block.word_offsets[text_of_word]) // PASSAGE_WORDS
    first = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
    last = np.append(first[1:], len(passage)) - 1
    size = block.word_ends[last] - block.word_starts[first] - 1
    at = ranges(block.word_starts[first], size)
    pairs = _PAIR_TABLE[block.data[at].astype(np.uint16) * np.uint16(256) + block.data[at + 1]]
    of_pair = np.repeat(passage[first], size)
    seen = np.bincount(of_pair * PAIR_CODES + pairs, minlength=n * PAIR_CODES).reshape(n, PAIR_CODES)
    out[:, :PAIR_CODES] = np.sqrt(seen / np.maximum(seen.sum(axis=1, keepdims=True), 1)) * 4
    words = np.bincount(passage, minlength=n)
    new = np.unique(block.word_hashes() ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    out[:, PAIR_CODES] = np.bincount(passage[new], minlength=n) / np.maximum(words, 1) * 4 - 2
    out[:, PAIR_CODES + 1] = np.log1p(words) / 4
    out[:, PAIR_CODES + 2] = words == 0
    out[:, PAIR_CODES + 3] = np.minimum(np.bincount(passage, block.word_ends - block.word_starts, minlength=n) / np.maximum(words, 1), 40) / 10
    return out, offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated attention over the passages of a document."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, ENCODING), "shift": (ENCODING,), "value": (ENCODING, ATTENTION), "gate": (ENCODING, ATTENTION), "weigh": (ATTENTION,), "out": (ENCODING,), "bias": (1,)}
        self.parts = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or k in ("weigh", "out") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    @classmethod
    def undecided(cls) -> AttentionModel:
        """A model that scores every document 0.5."""
        model = cls()
        model.parts["out"] = np.zeros_like(model.parts["out"])
        return model

    def _forward(self, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        p, size = self.parts, np.diff(np.append(at, len(x)))
        h = np.tanh(x @ p["encode"] + p["shift"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        raw = (value * gate) @ p["weigh"]
        grown = np.exp(raw - np.repeat(np.maximum.reduceat(raw, at), size))
        weight = grown / np.repeat(np.add.reduceat(grown, at), size)
        pooled = np.add.reduceat(weight[:, None] * h, at)
        return {"h": h, "value": value, "gate": gate, "weight": weight, "pooled": pooled, "score": _sigmoid(pooled @ p["out"] + p["bias"]), "size": size}

    def scores(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(x, offsets[:-1])["score"]

    def _gradients(self, x: np.ndarray, at: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parts, self._forward(x, at)
        error = (f["score"] - labels) * weights / weights.sum()
        d_pooled = np.repeat(error[:, None] * p["out"], f["size"], axis=0)
        d_weight = (d_pooled * f["h"]).sum(axis=1)
        d_raw = f["weight"] * (d_weight - np.repeat(np.add.reduceat(f["weight"] * d_weight, at), f["size"]))
        d_value = d_raw[:, None] * p["weigh"] * f["gate"] * (1 - f["value"] ** 2)
        d_gate = d_raw[:, None] * p["weigh"] * f["value"] * f["gate"] * (1 - f["gate"])
        d_h = (f["weight"][:, None] * d_pooled + d_value @ p["value"].T + d_gate @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ d_h, "shift": d_h.sum(axis=0), "value": f["h"].T @ d_value, "gate": f["h"].T @ d_gate, "weigh": (f["value"] * f["gate"]).T @ d_raw, "out": f["pooled"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.003, decay: float = 1e-3) -> AttentionModel:
        """Adam steps on the cross-entropy of the documents' labels, either label with equal weight in all."""
        rng, step = np.random.default_rng(1), 0
        share = np.bincount(labels, minlength=2) / len(labels)
        weights = np.where(labels == 1, 0.5 / max(share[1], 1e-9), 0.5 / max(share[0], 1e-9))
        first, second = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for some in np.split(order, range(batch, len(order), batch)):
                x, at = np.concatenate([bags[i] for i in some]), np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
                step += 1
                for k, g in self._gradients(x, at, labels[some], weights[some]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.parts[k] = (self.parts[k] * (1 - rate * decay) - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = SAMPLE) -> AttentionModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    ``learn_from`` is a condition on doc_id for the documents to use. Of those, about
    ``sample`` are drawn by a hash of their id, up to half of them with either label,
    which bounds what the driver holds and keeps a rare label.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & (F.lit(True) if learn_from is None else learn_from)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    found = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(found) < 2:
        return AttentionModel.undecided()
    share = F.lit(sample / 2) / F.when(F.col("quality") == 1, found[1]).otherwise(found[0])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [x[a:b].astype(np.float16).tobytes() for block in blocks(batch.column("text")) for x, o in [passages(block)] for a, b in zip(o[:-1], o[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(bags, pa.binary())], ["doc_id", "quality", "bag"])

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = texts.mapInArrow(run, "doc_id long, quality int, bag binary").toArrow()
    rows = rows.take(np.lexsort([[crc32(b) for b in rows["bag"].to_pylist()], np.asarray(rows["doc_id"])])) if rows.num_rows else rows
    marks = np.array(rows["quality"].to_pylist(), np.int64)
    if len(set(marks.tolist())) < 2:
        return AttentionModel.undecided()
    return AttentionModel().fit([np.frombuffer(b, np.float16).reshape(-1, FEATURES).astype(np.float32) for b in rows["bag"].to_pylist()], marks)


def _scored(model: AttentionModel, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in small_batches(batches):
        yield batch, np.concatenate([model.scores(*passages(block)) for block in blocks(batch.column("text"))])


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher where a good document is likelier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(model, batches):
            yield set_columns(batch, score=pa.array(scores.astype(float)))

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def keep_good(docs: DataFrame, model: AttentionModel, least: float = 0.5) -> DataFrame:
    """The documents with at least the given score, with their own columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(model, batches):
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
