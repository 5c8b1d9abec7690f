"""Sample a corpus so that sources, languages and topics hold given shares of its words.

The words of each combination of source, language and topic are counted. Iterative
proportional fitting then rakes these weights: it scales them to the target shares
of one of the three after another until all hold at once. The ratio of the raked to
the present weight, scaled to 1 at most, is the probability with which a document
of the combination stays. A hash of the document decides, so reruns agree.

Every source has a target of its own, however many there are: their weights stay in
a DataFrame. Languages and topics are few, so the driver rakes their combinations.

Topics are clusters of the documents' word use, found over all of them.

Odd input: a null source or language is a group of its own. Documents without
words stay with the probability of their combination, or always if no document
of its source, or of its language and topic, has words. An empty table gives an empty result.
Targets that can't hold together are met as nearly as raking gets; the mix tells the gap.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import Block, blocks, free_name, small_batches
from paymart.workspace import checkpoint_root, new_run_dir

TOPICS = 8
WORD_CODES = 512
DIMENSIONS = 12
#: Targets are the present shares to this power, so that small groups gain and large ones lose.
EVENNESS = 0.9
TOLERANCE = 1e-6
MOST_SWEEPS = 500
#: A group that misses its target share by more than this gives a warning.
NOTABLE_GAP = 0.001

_MIX = np.random.default_rng(3).normal(0, 1 / np.sqrt(DIMENSIONS), (WORD_CODES, DIMENSIONS)).astype(np.float32)


def word_use(block: Block) -> np.ndarray:
    """One row for each text: its hashed word counts, damped and projected to a few dimensions."""
    text = np.repeat(np.arange(block.n_texts), np.diff(block.word_offsets))
    code = (block.word_hashes() >> np.uint64(40)).astype(np.int64) % WORD_CODES
    seen = np.bincount(text * WORD_CODES + code, minlength=block.n_texts * WORD_CODES).reshape(-1, WORD_CODES)
    damped = np.sqrt(seen / np.maximum(seen.sum(axis=1, keepdims=True), 1))
    return (damped @ _MIX).round(4)


def described(docs: DataFrame) -> DataFrame:
    """source, lang, n_words and the word use of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = [(np.diff(b.word_offsets), word_use(b)) for b in blocks(batch.column("text"))]
            n, use = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), pa.array(n, pa.int64()), pa.array(list(use.astype(float)), pa.list_(pa.float64()))], ["source", "lang", "n_words", "use"])

    return docs.select("source", "lang", "text").mapInArrow(run, "source string, lang string, n_words long, use array<double>")


def tempered_targets(words: dict[str, float], evenness: float = EVENNESS) -> dict[str, float]:
    """Target shares from present word counts, raised to a power below 1."""
    raised = {k: v**evenness for k, v in words.items() if v > 0}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def _shares(cells: list[tuple[tuple[str | None, ...], float]]) -> np.ndarray:
    weights = np.array([w for _, w in cells], float)
    return weights / max(weights.sum(), 1e-300)


def _wanted(cells: list[tuple[tuple[str | None, ...], float]], targets: list[dict[str | None, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of group, the number of each cell's group and the share wanted for each group."""
    weights, kinds = _shares(cells), []
    for i, target in enumerate(targets):
        names: dict[str | None, int] = {}
        group = np.array([names.setdefault(c[i], len(names)) for c, _ in cells], np.int64)
        present = np.bincount(group, weights, len(names))
        wanted = np.array([target.get(n, np.nan) for n in names], float)
        free = np.isnan(wanted)
        wanted[free] = present[free] / max(present[free].sum(), 1e-300) * max(1 - wanted[~free].sum(), 0)
        kinds.append((group, wanted / max(wanted.sum(), 1e-300)))
    return kinds


def _gap(weights: np.ndarray, kinds: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """By how much the group furthest from its target share misses it."""
    return max(float(np.abs(np.bincount(group, weights, len(wanted)) - wanted).max(initial=0)) for group, wanted in kinds)


def rake(cells: list[tuple[tuple[str | None, ...], float]], targets: list[dict[str | None, float]]) -> np.ndarray:
    """The cells' weights, scaled until each kind of group has its target shares.

    ``cells`` has a group of each kind, and a weight. Groups without a target keep
    their present share of what the targets leave.
    """
    weights, kinds = _shares(cells), _wanted(cells, targets)
    for _ in range(MOST_SWEEPS):
        before = weights.copy()
        for group, wanted in kinds:
            present = np.bincount(group, weights, len(wanted))
            weights = weights * np.divide(wanted, present, out=np.zeros(len(wanted)), where=present > 0)[group]
        if np.abs(weights - before).max(initial=0) < TOLERANCE * before.max(initial=1):
            break
    return weights


class Mix:
    """What decides whether a document stays: the topics' centres, a factor for each
    language and topic, and one for each source in the DataFrame ``sources`` (source, factor).
    ``gap`` is the difference between share and target of the group that misses its target most."""

    def __init__(self, centres: np.ndarray, factors: dict[tuple[str | None, int], float], sources: DataFrame, gap: float = 0.0):
        self.centres, self.factors, self.sources, self.gap = centres, factors, sources, gap


def nearest(centres: np.ndarray, use: np.ndarray) -> np.ndarray:
    return ((use[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


def _source_targets(cells: DataFrame, named: dict[str, float] | None) -> DataFrame:
    """source, its cells, and ``target``, its share of the words. Sources that are not
    ``named`` keep their present share of what the named ones leave."""
    by_source = cells.groupBy("source").agg(F.collect_list("cell").alias("cell"), F.collect_list("n").alias("n"), F.sum("n").alias("words"))
    if not named:
        raised = by_source.withColumn("target", F.pow("words", F.lit(EVENNESS)))
    else:
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in named.items()], "name string, given double")
        by_source = by_source.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left").checkpoint()
        left, taken = by_source.agg(F.sum(F.when(F.col("given").isNull(), F.col("words"))), F.sum("given")).first()
        raised = by_source.withColumn("target", F.coalesce("given", F.col("words") / F.lit(left or 1.0) * F.lit(max(1 - (taken or 0.0), 0.0))))
    raised = raised.select("source", "cell", "n", "target").checkpoint()
    total = raised.agg(F.sum("target")).first()[0] or 1.0
    return raised.withColumn("target", F.col("target") / F.lit(total))


def _scaled(batch: pa.RecordBatch, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The factor that brings each source of a batch to its target; the source, number and words of each cell."""
    cell, n = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("cell", "n"))
    source = np.repeat(np.arange(batch.num_rows), batch.column("cell").value_lengths().to_numpy(zero_copy_only=False))
    present = np.bincount(source, n * factors[cell], batch.num_rows)
    return np.divide(batch.column("target").to_numpy(), present, out=np.zeros(batch.num_rows), where=present > 0), source, cell, n


def _cell_weights(sources: DataFrame, factors: np.ndarray) -> np.ndarray:
    """The weight of each language and topic once every source has its target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(len(factors))
        for batch in batches:
            scale, source, cell, n = _scaled(batch, factors)
            weights += np.bincount(cell, n * factors[cell] * scale[source], len(factors))
        held = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(weights[held])], ["cell", "weight"])

    out = np.zeros(len(factors))
    for r in sources.mapInArrow(run, "cell long, weight double").groupBy("cell").agg(F.sum("weight").alias("weight")).collect():
        out[r["cell"]] = r["weight"]
    return out


def _source_factors(sources: DataFrame, before: np.ndarray, factors: np.ndarray) -> DataFrame:
    """source, its factor, the largest product with the factor of a language and topic
    that it has, and the difference between its share and its target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scale, source, cell, n = _scaled(batch, before)
            most = np.zeros(batch.num_rows)
            np.maximum.at(most, source, scale[source] * factors[cell])
            share = np.bincount(source, n * factors[cell] * scale[source], batch.num_rows)
            gap = np.abs(share - batch.column("target").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(scale), pa.array(most), pa.array(gap)], ["source", "factor", "most", "gap"])

    return sources.mapInArrow(run, "source string, factor double, most double, gap double")


def plan_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, topics: int = TOPICS) -> Mix:
    """Fit the probabilities over all documents.

    ``targets`` can name shares for groups of ``source``, ``lang`` and ``topic``; by
    default they follow from ``tempered_targets``. The group of null is named None.
    """
    spark, targets = docs.sparkSession, targets or {}
    checkpoint_root(spark)
    rows = described(docs).checkpoint()
    vectors = rows.select("source", "lang", "n_words", array_to_vector("use").alias("features"))
    nothing = spark.createDataFrame([], "source string, factor double")
    if rows.isEmpty():
        return Mix(np.zeros((1, DIMENSIONS)), {}, nothing)
    model = KMeans(k=topics, seed=1, maxIter=10, initMode="random").fit(vectors)
    centres = np.array(model.clusterCenters())
    of_topic = model.transform(vectors).select("source", "lang", F.col("prediction").alias("topic"), "n_words")
    counted = of_topic.groupBy("source", "lang", "topic").agg(F.sum("n_words").cast("double").alias("n")).where("n > 0").checkpoint()
    groups = [(r["lang"], r["topic"], r["n"]) for r in counted.groupBy("lang", "topic").agg(F.sum("n").alias("n")).orderBy("lang", "topic").collect()]
    if not groups:
        return Mix(centres, {}, nothing)
    langs, topic, _ = zip(*groups)
    numbered = spark.createDataFrame(pa.table({"of_lang": pa.array(langs, pa.string()), "of_topic": pa.array(topic, pa.int32()), "cell": pa.array(range(len(groups)), pa.int64())}))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("topic") == F.col("of_topic"))
    sources = _source_targets(counted.join(F.broadcast(numbered), same), targets.get("source"))
    shares = []
    for i, kind in enumerate(("lang", "topic")):
        words: dict[str | None, float] = {}
        for v, t, n in groups:
            name = str(t) if i else v
            words[name] = words.get(name, 0) + n
        shares.append(targets.get(kind) or tempered_targets(words))
    factors, weights = np.ones(len(groups)), np.zeros(len(groups))
    for _ in range(MOST_SWEEPS):
        before, last = factors, weights
        weights = _cell_weights(sources, factors)
        cells = [((v, str(t)), w) for (v, t, _), w in zip(groups, weights.tolist())]
        raked = rake(cells, shares)
        factors = factors * np.divide(raked, weights, out=np.zeros(len(groups)), where=weights > 0)
        if np.abs(weights - last).max() < TOLERANCE * weights.max():
            break
    # As a written table its size is known, so Spark can tell whether to send it to every executor.
    folder = new_run_dir(spark, "source-factors")
    _source_factors(sources, before, factors).write.parquet(folder)
    fitted = spark.read.parquet(folder)
    most, gap = fitted.agg(F.max("most"), F.max("gap")).first()
    gap = max(gap, _gap(raked, _wanted(cells, shares)))
    if gap > NOTABLE_GAP:
        warnings.warn(f"the targets can't all be met: a group misses its share of the words by {gap:.2%}", stacklevel=2)
    of_source = fitted.select("source", (F.col("factor") / F.lit(most or 1.0)).alias("factor"))
    return Mix(centres, {(v, t): f for (v, t, _), f in zip(groups, factors.tolist())}, of_source, gap)


def sample_mix(docs: DataFrame, mix: Mix, seed: int = 0, report: bool = False) -> DataFrame:
    """The documents that stay, with all their columns; with ``report`` instead doc_id,
    source, lang, topic, n_words, and ``chance``, by which each was drawn."""
    names, place, key, rate = docs.columns, *(free_name(docs, n) for n in ("drawn", "of_source", "factor"))
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    centres, factors = mix.centres, mix.factors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(np.diff(b.word_offsets), nearest(centres, word_use(b))) for b in blocks(batch.column("text"))]
            n, topic = (np.concatenate(x) for x in zip(*found))
            pairs = zip(batch.column(rate).to_pylist(), batch.column("lang").to_pylist(), topic.tolist())
            chance = np.array([1.0 if s is None or (v, t) not in factors else min(s * factors[v, t], 1.0) for s, v, t in pairs])
            keep = pa.array(np.asarray(batch.column(place)) < chance)
            columns = {c: batch.column(c) for c in (("doc_id", "source", "lang") if report else names)}
            if report:
                columns |= {"topic": pa.array(topic.astype(np.int32)), "n_words": pa.array(n, pa.int64()), "chance": pa.array(chance)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns)).filter(keep)

    schema = docs.select("doc_id", "source", "lang", F.lit(0).alias("topic"), F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("chance")).schema if report else docs.schema
    sources = mix.sources.select(F.col("source").alias(key), F.col("factor").alias(rate))
    marked = docs.withColumn(place, drawn).join(sources, F.col("source").eqNullSafe(F.col(key)), "left").drop(key)
    return marked.mapInArrow(run, schema)
