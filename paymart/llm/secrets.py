"""Find secrets in texts: by their known forms, and by how random they look.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Every other long unbroken string is tested. Its
encoding (letters, hexadecimal, base32, base36 or base64) follows from its
characters. A chi-squared test for even use of the alphabet, a runs test and a
serial correlation test sort out strings that no random generator would make.

A string that passes could still be an ordinary name. The same three properties,
which characters it uses, how often their kind changes and how they follow each
other, are weighed: how much likelier are they in a random key of the encoding
than in ordinary text? One over that ratio bounds the probability of ordinary text
looking so random. The Benjamini-Hochberg rule over the strings of all documents
then bounds the share of false finds, so short strings need stronger evidence.

Odd input: a null text counts as empty and holds nothing. Spans are in code
points, with the end exclusive. Columns of the input with the name of a result
column give way to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import small_batches
from paymart.workspace import checkpoint_root

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: An equals sign only pads the end, so the value in NAME=value is a string of its own.
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
LEAST_VALUE = 8
#: A truly random string fails each of the three tests this seldom.
STRUCTURE_LEVEL = 0.001
#: The share of false finds among the strings found by their randomness.
FALSE_SHARE = 0.01
#: Smallest first. All but base64 hold letters of one case, which may be either.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "base32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: How often a capital, small letter, digit or sign follows each of these in long names, paths and addresses.
KIND_AFTER = {
    "A": {"A": 0.60, "a": 0.24, "0": 0.03, "+": 0.13},
    "a": {"A": 0.07, "a": 0.77, "0": 0.03, "+": 0.13},
    "0": {"A": 0.05, "a": 0.10, "0": 0.70, "+": 0.15},
    "+": {"A": 0.25, "a": 0.55, "0": 0.15, "+": 0.05},
}
#: How rarely each letter follows another, a row for each first letter: a digit d stands for a share of
#: about 2**-d. Counted over words in Dutch, English, French, German, Italian, Polish and Spanish.
_RARITY = """
55447656575343759343566866 37782888369378379457398969 38573992375588379574599975 36662777377666369556477976
56445657576453658334667686 37763468288577369455488978 36662755497564469445477988 27662777397566369454487988
45453558766453468544767896 27652678485665469746467996 26673775396576369544486988 36652768387466369754478968
24772878397756349756588978 36433637386665469743567967 65546657686442549345564986 38673776498477359355488979
48776989599878778776196999 36552757396655369544577965 46463765385566448643476966 37662775397667469455577957
45554657466443659334777886 28781989399777389678689999 27663886397775479657698947 46453666396655539657653677
35355667565544549534575987 27662977387764469766495946
""".split()
_SHARES = np.array([[2.0 ** -int(d) for d in row] for row in _RARITY])
LETTER_AFTER = _SHARES / _SHARES.sum(axis=1, keepdims=True)
MASK = "[secret]"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the known forms, leftmost first and apart within each kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def encoding_of(value: str) -> str:
    """The smallest alphabet that covers a string; url-safe signs count as those of base64."""
    one_case = value in (value.lower(), value.upper())
    return next((k for k, alphabet in ALPHABETS.items() if one_case and not set(value.lower()) - set(alphabet)), "base64")


def structure(value: str) -> float:
    """The smallest p-value of the three tests for a random string of the inferred encoding."""
    kind = encoding_of(value)
    alphabet = ALPHABETS[kind]
    clean = value.replace("-", "+").replace("_", "/") if kind == "base64" else value.lower()
    x = np.array([alphabet.index(c) for c in clean], float)
    n, size = len(x), len(alphabet)
    # Chi-squared over eight parts of the alphabet, by Wilson and Hilferty's normal approximation.
    counts = np.bincount((x * 8 // size).astype(int), minlength=8)
    expected = n / size * np.bincount(np.arange(size) * 8 // size)
    chi = ((counts - expected) ** 2 / expected).sum()
    uneven = ((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63)
    high = x >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = x - x.mean()
    serial = (centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9) * math.sqrt(n) + 1 / math.sqrt(n)
    both_sides = max(abs(runs - mean) / spread, abs(serial))
    return min(0.5 * math.erfc(uneven / math.sqrt(2)), math.erfc(both_sides / math.sqrt(2)))


def ordinary(value: str) -> float:
    """A bound on the probability that ordinary text looks this much like a random key of its encoding.

    The ratio of a string's probabilities as a key and as ordinary text is 1 on
    average over ordinary text, so it exceeds r there with a probability of at
    most 1/r. The best of several encodings counts, hence their number as a factor.
    """
    kinds = ["A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else "+" for c in value]
    codes = [ord(c) - ord("a") for c in value.lower()]
    as_text = 0.0
    for i in range(1, len(value)):
        as_text += math.log(KIND_AFTER[kinds[i - 1]][kinds[i]])
        if kinds[i] in "0+":
            as_text -= math.log(10 if kinds[i] == "0" else 4)
        else:
            as_text += math.log(LETTER_AFTER[codes[i - 1], codes[i]] if kinds[i - 1] in "Aa" else 1 / 26)
    as_key = -(len(value) - 1) * math.log(len(ALPHABETS[encoding_of(value)]))
    return math.exp(min(0.0, as_text - as_key + math.log(len(ALPHABETS))))


def tested_strings(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, float]]:
    """(start, end, p-value) of every long string outside of the known spans. A
    string with structure has the p-value 1."""
    found = []
    for m in LONG.finditer(text):
        start, end = m.span()
        value = m[0].rstrip("=")
        if not any(s < end and start < e for _, s, e in known):
            found.append((start, end, ordinary(value) if structure(value) >= STRUCTURE_LEVEL else 1.0))
    return found


_FOUND = "known array<struct<kind:string,start:int,end:int>>, tested array<struct<start:int,end:int,p:double>>"


def scan(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` other than text, with the known spans and the tested strings of each text."""
    kept = [c for c in docs.columns if c.lower() not in ("text", "known", "tested")]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    tests = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            known, tested = [], []
            for text in batch.column("text").to_pylist():
                known.append(own := known_spans(text or ""))
                tested.append(tested_strings(text or "", own))
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in k] for k in known], [[dict(zip(("start", "end", "p"), s)) for s in t] for t in tested]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rows[0], spans), pa.array(rows[1], tests)], [*kept, "known", "tested"])

    nothing = {"known": F.lit(None).cast(_FOUND.split(" ", 1)[1].split(", tested")[0]), "tested": F.lit(None).cast(_FOUND.split("tested ")[1])}
    return docs.select(*kept, "text").mapInArrow(run, docs.select(*kept).withColumns(nothing).schema)


def significance_limit(scanned: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """The largest p-value that counts, by Benjamini and Hochberg's rule over all tested strings.

    Spark counts the strings by the logarithm of their p-value, in steps of a
    tenth, so the driver gets a few hundred counts whatever the corpus.
    """
    step = F.greatest(F.lit(-3000), F.ceil(F.log10(F.greatest("t.p", F.lit(1e-300))) * 10)).cast("int")
    counts = scanned.select(F.explode("tested").alias("t")).groupBy(step.alias("step")).count().orderBy("step").collect()
    total, seen, limit = sum(r["count"] for r in counts), 0, 0.0
    for r in counts:
        seen += r["count"]
        if 10 ** (r["step"] / 10) <= false_share * seen / total:
            limit = 10 ** (r["step"] / 10)
    return limit


def find_secrets(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` other than text, and ``secrets``: (kind, start, end) of
    every secret, by start and then in the order of KINDS; ``known`` has those of known form."""
    checkpoint_root(docs.sparkSession)
    scanned = scan(docs).checkpoint()
    limit = significance_limit(scanned)
    random = F.transform(F.filter("tested", lambda t: t["p"] <= limit), lambda t: F.struct(F.lit("random").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return scanned.withColumns({"known": _in_order(F.col("known")), "secrets": _in_order(F.concat("known", random))}).drop("tested")


def _in_order(spans):
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, counts of each known form, a digest of the known spans, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"))
    text = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(text("known"), 256).alias("base_sha256"), text("secrets").alias("spans"))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every secret replaced; an assignment keeps its name."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if kind == "assign":
            start = end - len(ASSIGN.match(text, start)[2])
        if end > at:
            parts += [text[at : max(start, at)], MASK]
            at = end
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in their texts replaced, and n_chars to match where there is such a column.

    Texts without secrets stay as they are. The texts are scanned twice, which
    costs less than shuffling them to join them with their spans.
    """
    limit = significance_limit(scan(docs.select("text")))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            changed = {}
            for i, text in enumerate(texts):
                known = known_spans(text or "")
                if spans := known + [("random", s, e) for s, e, p in tested_strings(text or "", known) if p <= limit]:
                    texts[i] = changed[i] = masked(text, spans)
            columns = {c: batch.column(c) for c in names}
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                lengths = columns["n_chars"].to_pylist()
                for i, text in changed.items():
                    lengths[i] = len(text)
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(run, docs.schema)
