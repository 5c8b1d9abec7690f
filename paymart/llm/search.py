"""Exact top-k search by BM25, with documents as queries.

Document counts of the words and the mean length come from the whole corpus. The
documents are dealt into shards, which meet the queries in groups of many. A shard
holds the lists of documents of its rarer words, and a table of the weights of its
most common ones. The rare words are scored first, and the best documents by them in
full. A block of neighbouring documents is scored for the common words only if its
largest weights can still lift one of them to the k-th best score so far (block-max
pruning, as in WAND). Blocks are scored in single precision, and the documents that may
be among the best once more in double precision. Since every shard uses the same
statistics, the best k of all shards' results are the exact answer.

Words are lower-cased in A-Z. Every distinct word of a query counts once.

Odd input: a null or wordless query finds nothing. Documents without a word of
the query are not found. Ties go to the smaller doc_id; documents without an id
are searched and come last among ties. Repeated rows are found as often as they
occur; as queries, rows of one id are one query with the words of all.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import blocks, ranges, small_batches
from paymart.workspace import checkpoint_root

K1, B = 1.2, 0.75
TOP = 10
BLOCK_DOCS = 64
#: By how much, as a share of it, a score in single precision can differ from the exact one, with room to spare.
ROUGHNESS = 1e-4
#: Words in a shard, and queries that meet it in one task: about as many, which bounds its memory.
SHARD_WORDS = 2_500_000
QUERIES_AT_ONCE = 8_192
#: Groups of shards at most, since each of them sends its own best documents of every query.
SHARD_GROUPS = 96
#: Words of a shard whose weights are kept as a table, and queries that are scored together.
COMMON_WORDS = 512
QUERIES_TOGETHER = 64


def word_counts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, count) of each distinct word of each text in lower case, in order of both, and all texts' lengths in words."""
    found, lengths, row = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32))], [np.zeros(0, np.int64)], 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for block in blocks(pc.ascii_lower(chunk)):
            n = np.diff(block.word_offsets)
            lengths.append(n)
            text, word = np.repeat(np.arange(row, row + block.n_texts, dtype=np.int32), n), block.word_hashes().view(np.int64)
            order = np.lexsort((word, text))
            text, word = text[order], word[order]
            first = np.flatnonzero(_new(text) | _new(word))
            found.append((text[first], word[first], np.diff(np.append(first, len(text))).astype(np.int32)))
            row += block.n_texts
    return (*(np.concatenate(x) for x in zip(*found)), np.concatenate(lengths))


def _new(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.concatenate((np.ones(min(len(x), 1), bool), x[1:] != x[:-1]))


def _alike(text: np.ndarray, word: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The texts in the order of their most frequent word, and of their length."""
    most = np.zeros(len(length), np.int64)
    by_count = np.lexsort((count, text))
    last = np.flatnonzero(np.append(_new(text[by_count])[1:], np.ones(min(len(text), 1), bool)))
    most[text[by_count[last]]] = word[by_count[last]]
    return np.lexsort((length, most))


class Shard:
    """An index over some documents: lists for rare words, a table with the largest weights of each block for common ones."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, mean_length: float):
        doc, word, count, length = word_counts(texts)
        #: The text at each place of the index. Neighbours share their most frequent word, so that
        #: texts of one language and kind fill whole blocks, which queries of another one skip.
        self.texts = _alike(doc, word, count, length)
        place = np.empty(len(length), np.int64)
        place[self.texts] = np.arange(len(length))
        norm = K1 * (1 - B + B * length / max(mean_length, 1e-9))
        weight = count * (K1 + 1) / (count + norm[doc])
        order = np.argsort(word, kind="stable")
        self.doc, word, self.weight = place[doc[order]].astype(np.int32), word[order], weight[order]
        #: The postings of words[i] are entries[i] up to entries[i + 1].
        first = np.flatnonzero(_new(word))
        self.words, self.entries = word[first], np.append(first, len(word))
        n = np.diff(self.entries)
        common = np.argsort(-n, kind="stable")[:COMMON_WORDS]
        self.column = np.full(len(n), -1)
        self.column[common] = np.arange(len(common))
        self.n_blocks = -(-len(length) // BLOCK_DOCS)
        table = np.zeros((self.n_blocks * BLOCK_DOCS, len(common)))
        postings = ranges(self.entries[common], n[common])
        table[self.doc[postings], np.repeat(np.arange(len(common)), n[common])] = self.weight[postings]
        self.table = table
        self.rough = table.astype(np.float32).reshape(self.n_blocks, BLOCK_DOCS, len(common))
        self.most = table.reshape(self.rough.shape).max(1)

    def best(self, words: np.ndarray, idf: np.ndarray, ranks: np.ndarray, k: int) -> list[tuple[int, float]]:
        """(document, score) of the best k; ``ranks`` orders documents with equal scores."""
        return self.best_of_each([words], [idf], ranks, k, np.zeros(1))[0]

    def best_of_each(self, words: list[np.ndarray], idf: list[np.ndarray], ranks: np.ndarray, k: int, floor: np.ndarray) -> list[list[tuple[int, float]]]:
        """The best k for each query, without those that score less than its ``floor``."""
        if not len(self.words):
            return [[] for _ in words]
        n_docs = self.n_blocks * BLOCK_DOCS
        query, word, idf = np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words), np.concatenate(idf)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        here = self.words[at] == word
        query, at, idf = query[here], at[here], idf[here]
        column = self.column[at]
        common, rare = column >= 0, column < 0
        asked = np.zeros((len(words), self.most.shape[1]))
        asked[query[common], column[common]] = idf[common]
        n = self.entries[at[rare] + 1] - self.entries[at[rare]]
        postings = ranges(self.entries[at[rare]], n)
        weights = np.repeat(idf[rare], n)
        weights *= self.weight[postings]
        rare_scores = np.bincount(np.repeat(query[rare] * n_docs, n) + self.doc[postings], weights, len(words) * n_docs)
        rare_scores = rare_scores.astype(float, copy=False).reshape(len(words), n_docs)
        if n_docs >= k:
            # The scores of any k documents tell what the k-th best has at least.
            some = np.argpartition(rare_scores, n_docs - k, axis=1)[:, n_docs - k :]
            whole = np.take_along_axis(rare_scores, some, 1) + (self.table[some] @ asked[:, :, None])[:, :, 0]
            floor = np.maximum(floor, whole.min(1))
        floor = floor * (1 - ROUGHNESS)
        scores = rare_scores.astype(np.float32).reshape(len(words), self.n_blocks, BLOCK_DOCS)
        reached = asked @ self.most.T + scores.max(2) >= floor[:, None]
        rough_asked = asked.astype(np.float32)
        for block in np.flatnonzero(reached.any(0)):
            reach = np.flatnonzero(reached[:, block])
            scores[reach, block] += rough_asked[reach] @ self.rough[block].T
        scores = scores.reshape(len(words), n_docs)
        floor = np.maximum(floor, _kth(scores, k) * (1 - ROUGHNESS))
        found = []
        for i, least in enumerate(floor):
            places = np.flatnonzero((scores[i] >= least) & (scores[i] > 0))
            docs, exact = self.texts[places], (rare_scores[i, places] + self.table[places] @ asked[i]).round(9)
            keep = np.lexsort((ranks[docs], -exact))[:k]
            found.append(list(zip(docs[keep].tolist(), exact[keep].tolist())))
        return found


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, 0 if it has fewer."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n >= k else np.zeros(len(scores))


def _gathered(most_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gather the rows of a task into lists of about ``most_bytes``, each with a number of its own."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if held and (batch is None or size >= most_bytes):
                rows = pa.Table.from_batches(held).combine_chunks().to_struct_array().combine_chunks()
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["number", "rows"])
                number, held, size = number + 1, [], 0

    return gather


def top_documents(docs: DataFrame, queries: Column, k: int = TOP) -> DataFrame:
    """query_id, rank, doc_id and score of the best ``k`` documents for each document
    of ``docs`` (doc_id, text) that the condition ``queries`` chooses."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, word, _, length = word_counts(batch.column("text"))
            words, n = np.unique(word, return_counts=True)
            # The word 0 carries the number of documents, and of all their words.
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, 0)), pa.array(np.append(n, len(length))), pa.array(np.append(np.zeros(len(n), np.int64), length.sum()))], ["word", "n", "total"])

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, word, _, _ = word_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(word)], ["query_id", "word"])

    asked = docs.where(queries).mapInArrow(list_words, "query_id long, word long").distinct()
    counts = docs.mapInArrow(count, "word long, n long, total long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    known = counts.join(asked.select("word").distinct().union(spark.range(1).select(F.col("id").alias("word"))), "word", "left_semi").checkpoint()
    whole = known.where("word = 0").agg(F.max("n"), F.max("total")).first()
    n_docs, mean_length = whole[0] or 0, (whole[1] or 0) / max(whole[0] or 1, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query's words and their document counts as bytes, since each shard gets a copy."""
        for batch in batches:
            lists = [x.values for x in batch.column("words")]
            packed = [pa.array([np.asarray(x.field(c)).astype(kind).tobytes() for x in lists], pa.binary()) for c, kind in (("word", np.int64), ("n", np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), *packed], ["query_id", "words", "counts"])

    listed = asked.join(known.where("word != 0").select("word", "n"), "word").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
    weighed = listed.mapInArrow(pack, "query_id long, words binary, counts binary").checkpoint()
    shards, parts = max(-(-(whole[1] or 0) // SHARD_WORDS), 1), max(-(-weighed.count() // QUERIES_AT_ONCE), 1)
    gather = _gathered(4 * SHARD_WORDS)
    dealt = docs.repartition(min(shards, SHARD_GROUPS), "doc_id", "text")
    dealt = dealt.mapInArrow(lambda batches: gather(small_batches(batches)), "number long, rows array<struct<doc_id:long,text:string>>")
    sent = weighed.coalesce(parts).mapInArrow(_gathered(2**26), "number long, rows array<struct<query_id:long,words:binary,counts:binary>>")
    # Every shard meets every group of queries. Both are read where they lie, so no copies are shuffled.
    pairs = dealt.toDF("shard", "docs").crossJoin(sent.select(F.col("rows").alias("asked")).hint("shuffle_replicate_nl"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, number = {}, None
        for batch in batches:
            for row in range(batch.num_rows):
                if number != (number := batch.column("shard")[row].as_py()):
                    texts, shard = batch.column("docs")[row].values, None
                    ids = texts.field("doc_id").to_pylist()
                    shard, ranks = Shard(texts.field("text"), mean_length), np.array([2**63 - 1 if i is None else i for i in ids], np.int64)
                wanted = batch.column("asked")[row].values
                for start in range(0, len(wanted), QUERIES_TOGETHER):
                    some = wanted.slice(start, QUERIES_TOGETHER)
                    queries, lists, counts = (pc.struct_field(some, c) for c in ("query_id", "words", "counts"))
                    queries, counts = queries.to_pylist(), [np.frombuffer(c.as_buffer(), np.int32) for c in counts]
                    idf = [np.log1p((n_docs - n + 0.5) / (n + 0.5)) for n in counts]
                    floor = np.array([-best[q][-1][0] if len(best.get(q, ())) == k else 0.0 for q in queries])
                    hits = shard.best_of_each([np.frombuffer(w.as_buffer(), np.int64) for w in lists], idf, ranks, k, floor)
                    for q, new in zip(queries, hits):
                        best[q] = sorted(best.get(q, []) + [(-s, ids[d] is None, ids[d] or 0) for d, s in new])[:k]
        found = [[{"below": s, "no_id": none, "doc_id": None if none else i} for s, none, i in hits] for hits in best.values()]
        kind = pa.list_(pa.struct([("below", pa.float64()), ("no_id", pa.bool_()), ("doc_id", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int64()), pa.array(found, kind)], ["query_id", "best"])

    found = pairs.mapInArrow(search, "query_id long, best array<struct<below:double,no_id:boolean,doc_id:long>>")
    merged = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    ranked = merged.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.doc_id", (-F.col("hit.below")).alias("score"))
