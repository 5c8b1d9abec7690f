"""Tell the language of texts: first its family, then the language within the family.

Families differ much and one linear classifier for each separates them. Closely
related languages are separated by linear support vector machines for every pair
of them, which vote. All work on hashed counts of the bytes and of runs of two and
three bytes in the whole text.

The machines are trained on a bounded sample of labelled texts for each
language; every text is classified.

Odd input: a null text or one without a letter is ``und``. Texts whose label is
null are not learned from; copies are learned from once. A language without a known family is one of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import Block, blocks, set_columns, small_batches

#: ISO 639-1 codes of languages by family.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy lb af",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tt",
    "indic": "hi bn ur mr gu pa ne",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
CODES = 2048
#: Labelled texts of each language to learn from, at most: about as many are drawn by a hash of their id.
SAMPLE = 600
UNKNOWN = "und"

_TABLES = np.random.default_rng(11).integers(0, CODES, (2, 1 << 16)).astype(np.int32)


def counts(block: Block) -> np.ndarray:
    """One row for each text: the square roots of its shares of hashed byte runs."""
    data = block.data
    out = np.zeros((block.n_texts, CODES), np.float32)
    if len(data) > 2:
        text = np.repeat(np.arange(block.n_texts) * CODES, np.diff(block.text_offsets))
        inside = text[:-2] == text[2:]
        # Small and capital letters count alike; so do all white space and digits.
        lowered = np.where((data >= 65) & (data <= 90), data + np.uint8(32), np.where((data >= 48) & (data <= 57), np.uint8(48), np.where(data < 33, np.uint8(32), data)))
        pairs = lowered[:-1].astype(np.uint16) * np.uint16(256) + lowered[1:]
        two = _TABLES[0][pairs[:-1]]
        three = _TABLES[1][pairs[:-1] ^ (lowered[2:].astype(np.uint16) * np.uint16(40503))]
        text, size = text[:-2][inside], out.size
        out[:] = (np.bincount(text + two[inside], minlength=size) + np.bincount(text + three[inside], minlength=size)).reshape(out.shape)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last one is the shift.

    Accelerated gradient steps; either side counts with equal weight in all.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(1 - y * (x @ ahead), 0) * y * weight
        new = ahead + 0.25 * (2 * (short @ x) - penalty * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


class LanguageModel:
    """A linear classifier for each family, and one for each pair of languages within a family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        self.members = defaultdict(list)
        for language in sorted(set(languages.tolist())):
            self.members[FAMILY_OF.get(language, language)].append(language)
        self.families = sorted(self.members)
        family = np.array([FAMILY_OF.get(v, v) for v in languages.tolist()])
        self.family_weights = np.array([fit_svm(x, family == f) for f in self.families]).reshape(-1, CODES + 1)
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                own = (languages == a) | (languages == b)
                self.pairs[a, b] = fit_svm(x[own], languages[own] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language, score) of each row. The score is the probability of the family's
        and the closest pair's decision, from their distances to the boundaries."""
        if not self.families:
            return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        margins = x @ self.family_weights.T
        family = margins.argmax(axis=1)
        found = np.empty(len(x), object)
        score = 1 / (1 + np.exp(-3 * margins.max(axis=1)))
        for i, name in enumerate(self.families):
            rows, members = np.flatnonzero(family == i), self.members[name]
            votes, margin = np.zeros((len(rows), len(members))), np.full((len(rows), len(members)), np.inf)
            for (a, b), weights in self.pairs.items():
                if a in members:
                    m, ia, ib = x[rows] @ weights, members.index(a), members.index(b)
                    votes[:, ia] += m > 0
                    votes[:, ib] += m <= 0
                    margin[:, ia] = np.minimum(margin[:, ia], m)
                    margin[:, ib] = np.minimum(margin[:, ib], -m)
            best = (votes + np.tanh(np.nan_to_num(margin, posinf=1)) / 4).argmax(axis=1)
            found[rows] = np.array(members, object)[best]
            score[rows] *= 1 / (1 + np.exp(-3 * margin[np.arange(len(rows)), best]))
        return found, score


def train(docs: DataFrame, learn_from: Column | None = None, sample: int = SAMPLE) -> LanguageModel:
    """Learn from text and lang of ``docs``; ``learn_from`` is a condition for the rows to use."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    shares = {r["lang"]: sample / r["count"] for r in usable.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel(np.zeros((0, CODES), np.float32), np.zeros(0, object))
    limit = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", "text", F.lit("language")), F.lit(1_000_000)) < limit * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for block in blocks(batch.column("text")) for row in counts(block)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "x"])

    rows = drawn.select("lang", "text").distinct().mapInArrow(run, "lang string, x binary").toArrow()
    order = sorted(zip(rows["lang"].to_pylist(), rows["x"].to_pylist()))
    return LanguageModel(np.array([np.frombuffer(x, np.float16) for _, x in order], np.float32), np.array([v for v, _ in order], object))


def _has_letter(text: str | None) -> bool:
    return bool(text) and (text[:200].strip(" .,-0123456789\n")[:1].isalpha() or any(map(str.isalpha, text)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1; 0 where the language is unknown)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [model.predict(counts(block)) for block in blocks(batch.column("text"))]
            language, score = (np.concatenate(part) for part in zip(*found))
            silent = ~np.array([_has_letter(t) for t in batch.column("text").to_pylist()], bool)
            language[silent], score[silent] = UNKNOWN, 0
            yield set_columns(batch, lang_pred=pa.array(language, pa.string()), score=pa.array(score.astype(float)))

    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0)}).schema)
