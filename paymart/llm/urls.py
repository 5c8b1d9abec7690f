"""Allow or block web addresses by rules, and by a learned classifier where no rule fits.

Rules name a host and the start of a path. They also label the addresses they
fit, and gradient-boosted trees learn from those to judge the others by lexical
features: lengths, depth, the share of digits, entropy, parameters, and how often
addresses with the same host ending were blocked.

Everything is built from DataFrame functions and Spark's own learner.

Odd input: an address that is null or has no ``://`` has an empty host and path
and is judged by its features. Without labelled addresses of both kinds the
classifier gives everything the one verdict there is, or ``allow``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.workspace import checkpoint_root

#: Labelled addresses to learn from, at most: about as many are drawn by a hash of the address.
SAMPLE = 20_000
#: Of a rarer verdict, about so many addresses are drawn all the same, or all there are.
LEAST_SAMPLE = 2_000
TREES = 12
DEPTH = 4
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def split_url(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of their url."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract("_rest", r"(?s)\A[^/?#]*", 0)
    after = F.expr("substring(_rest, length(_host) + 1)")
    return (
        pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
        .withColumn("_host", host)
        .withColumns({"host": F.translate("_host", CAPITALS, SMALL), "path": F.regexp_extract(after, r"(?s)\A[^?#]*", 0)})
        .drop("_rest", "_host")
    )


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (with host and path) with ``rule`` and ``ruled``: the longest rule that fits, and its verdict."""
    fits = F.lit(None).cast("struct<rule:string,ruled:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fit = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        fits = F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("ruled"))).otherwise(fits)
    return pages.withColumn("_fit", fits).withColumns({"rule": F.col("_fit.rule"), "ruled": F.col("_fit.ruled")}).drop("_fit")


def _features(pages: DataFrame) -> tuple[DataFrame, list[str]]:
    """``pages`` with lexical features of the url, and their names."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    count = lambda text, signs: F.length(text) - F.length(F.translate(text, signs, ""))
    # The entropy of the characters, from how often each distinct one occurs.
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    features = {
        "f_length": length,
        "f_host": F.length("host"),
        "f_path": F.length("path"),
        "f_depth": count(F.col("path"), "/"),
        "f_labels": count(F.col("host"), "."),
        "f_digits": count(url, "0123456789") / F.greatest(length, F.lit(1)),
        "f_hyphens": count(F.col("host"), "-"),
        "f_parameters": F.when(F.contains(url, F.lit("?")), count(url, "&") + 1).otherwise(0),
        "f_entropy": F.coalesce(entropy, F.lit(0.0)),
        "f_secure": url.startswith("https:").cast("int"),
    }
    return pages.withColumns({k: v.cast("double") for k, v in features.items()}), list(features)


def judge(pages: DataFrame, rules: list[Rule], sample: int = SAMPLE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``, the
    classifier's probability that an address is to be blocked."""
    checkpoint_root(pages.sparkSession)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "p_block")]
    ruled = apply_rules(split_url(pages.select(F.struct(*kept).alias("own"), "url")), rules)
    suffix = F.substring_index("host", ".", -1)
    # One row per host ending, from all labelled addresses.
    seen = ruled.where("ruled is not null").groupBy(suffix.alias("suffix"), "ruled").count()
    blocked = F.sum(F.when(F.col("ruled") == "block", F.col("count")).otherwise(0))
    suffixes = seen.groupBy("suffix").agg(((blocked + 1) / (F.sum("count") + 2)).alias("f_suffix"), F.log1p(F.sum("count")).alias("f_suffix_seen"))
    result = lambda verdict, p_block: ["own.*", "host", "path", "rule", F.coalesce("ruled", verdict).alias("verdict"), p_block.alias("p_block")]
    totals = {r["ruled"]: r["n"] for r in seen.groupBy("ruled").agg(F.sum("count").alias("n")).collect()}
    if len(totals) < 2:
        only = next(iter(totals), "allow")
        return ruled.select(*result(F.lit(only), F.lit(float(only == "block"))))
    described, names = _features(ruled)
    described = described.withColumn("suffix", suffix).join(suffixes, "suffix", "left").fillna({"f_suffix": 0.5, "f_suffix_seen": 0.0})
    vectors = VectorAssembler(inputCols=[*names, "f_suffix", "f_suffix_seen"], outputCol="x")
    shares = {verdict: max(sample / sum(totals.values()), LEAST_SAMPLE / n) for verdict, n in totals.items()}
    drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < F.when(F.col("ruled") == "block", shares["block"]).otherwise(shares["allow"]) * 1_000_000
    labelled = described.where(F.col("ruled").isNotNull() & drawn).dropDuplicates(["url"])
    learned = vectors.transform(labelled).select("x", (F.col("ruled") == "block").cast("double").alias("y"))
    model = GBTClassifier(featuresCol="x", labelCol="y", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(learned.checkpoint())
    p_block = vector_to_array(model.getProbabilityCol())[1]
    return model.transform(vectors.transform(described)).select(*result(F.when(p_block >= 0.5, "block").otherwise("allow"), p_block))
