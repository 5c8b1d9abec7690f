"""Give each document the text of the next one in the order of their ids.

The ids are cut into ranges by approximate quantiles. Each range goes to one task
as a whole, in order, together with a copy of the first document of the range
that follows. So every text is shuffled once and no task sees the whole order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import small_batches


def beside_next(docs: DataFrame, compare: Callable[[pa.Array, list[str], list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Call ``compare(ids, texts, next texts)`` on pieces of (doc_id, text) in
    descending order of doc_id; the document after the last is the first.

    Nulls come last, and documents with equal ids follow each other in the order
    of their texts' hashes. Null texts are empty. A single document is its own next.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * partitions
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    placed = docs.withColumn("_place", place)
    cuts = placed.approxQuantile("_place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    if not cuts:
        return spark.createDataFrame([], schema)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(placed)
    firsts = {r["_range"]: r["_first"] for r in ranged.groupBy("_range").agg(F.max("_place").alias("_first")).collect()}
    order = sorted(firsts, reverse=True)
    # The first place of each range is wanted at the end of the range before it.
    before = {firsts[r]: order[i - 1] for i, r in enumerate(order)}
    lookup = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
    copies = F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("extra")), F.struct(lookup[F.col("_place")].alias("r"), F.lit(True).alias("extra")))
    dealt = ranged.select("doc_id", "text", "_place", F.explode(F.filter(copies, lambda c: c["r"].isNotNull())).alias("_to"))
    dealt = dealt.select("doc_id", "text", F.col("_to.r").alias("r"), F.col("_to.extra").alias("extra")).repartition(partitions, "r")
    in_order = dealt.sortWithinPartitions(F.desc("r"), "extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple | None = None  # the last row, whose next text is not known yet
        for batch in small_batches(batches, most_bytes=4 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = list(zip(batch.column("doc_id").to_pylist(), texts, batch.column("extra").to_pylist()))
            rows = [waiting, *rows] if waiting else rows
            waiting = rows[-1]
            pairs = [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:]) if not a[2]]
            if pairs:
                ids, own, following = zip(*pairs)
                yield compare(pa.array(ids, pa.int64()), list(own), list(following))

    return in_order.select("doc_id", "text", "extra").mapInArrow(run, schema)
