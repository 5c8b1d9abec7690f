"""Encode texts as byte-pair tokens and decode them, over whole corpora.

A byte pair that occurs inside no vocabulary token can never be merged, so a text
may be cut there. The cuts used are those that also leave the splitting into
words as it is: before a space, and between two letters. The fragments are then
encoded independently of each other, each distinct one once, and their tokens
concatenated. The result equals encoding the whole text at once.

The vocabulary is a byte-level BPE file for the tokenizers library; strings of
added tokens, such as an end-of-text mark, become their own ids.

Odd input: a null or empty text has no tokens, and decodes to an empty text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from paymart.llm.buffers import blocks, set_columns, small_batches

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct fragments whose tokens a worker keeps; beyond that it starts anew.
KEPT_FRAGMENTS = 400_000


@cache
def bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """One vocabulary: its certain cuts, and its tokens' bytes."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(vocabulary)
        added = {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        self._added = list(added.values())
        size = self._tokenizer.get_vocab_size()
        byte_of = bytes_of_characters()
        self.token_bytes = [added.get(i) or bytes(byte_of[c] for c in self._tokenizer.id_to_token(i)) for i in range(size)]
        inside = np.zeros((256, 256), bool)
        for token in self.token_bytes:
            inside[list(token[:-1]), list(token[1:])] = True
        letter = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
        space = np.isin(np.arange(256), [*b" \t\n\r\x0b\x0c"])
        safe = letter[:, None] & letter[None, :]
        safe[~space, 0x20] = True
        #: cuts[a, b]: a text can be cut between the bytes a and b.
        self.cuts = (~inside & safe).ravel()
        merged = [self._tokenizer.token_to_id("".join(m if isinstance(m, list) else m.split(" "))) for m in parsed["model"]["merges"]]
        #: Where ids follow the order of the merges, they serve as ranks, and one fragment is encoded sooner that way.
        self._ranked = merged == sorted(merged) and Encoding("ranked", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(self.token_bytes) if i not in added}, special_tokens={})
        #: The ids of known fragments as 32-bit integers: a list of numbers would take three times the memory.
        self._known: dict[bytes, bytes] = {}

    def _encode_fragments(self, fragments: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        plain = [f for f in fragments if self._ranked and not any(a in f for a in self._added)]
        yield from ((f, self._ranked.encode_ordinary(f.decode())) for f in plain)
        rest = list(set(fragments).difference(plain)) if len(plain) < len(fragments) else []
        yield from zip(rest, (e.ids for e in self._tokenizer.encode_batch_fast([f.decode() for f in rest], add_special_tokens=False)))

    def encode(self, texts: pa.Array) -> Iterator[list[int]]:
        """The token ids of each text."""
        return (ids.tolist() for ids in self.encode_arrays(texts))

    def encode_arrays(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, as an array."""
        for block in blocks(texts):
            data, offsets = block.data, block.text_offsets
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = self.cuts[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]]
            cut[offsets] = True
            bounds = np.flatnonzero(cut)
            raw, ends = data.tobytes(), bounds.tolist()
            fragments = [raw[a:b] for a, b in zip(ends, ends[1:])]
            if len(self._known) > KEPT_FRAGMENTS:
                self._known.clear()
            if new := list(set(fragments) - self._known.keys()):
                self._known.update((f, array("i", ids).tobytes()) for f, ids in self._encode_fragments(new))
            at = np.searchsorted(bounds, offsets).tolist()
            ids = list(map(self._known.__getitem__, fragments))
            for a, b in zip(at, at[1:]):
                yield np.frombuffer(b"".join(ids[a:b]), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


@cache
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file; it travels to the tasks with the function that uses it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each text's tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in small_batches(batches, most_bytes=4 << 20):
            ids = pa.array(list(codec.encode_arrays(batch.column("text"))), pa.list_(pa.int32()))
            yield set_columns(batch, token_ids=ids)

    return docs.mapInArrow(run, docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; null ids are an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [codec.decode(x or []) for x in part.column("token_ids").to_pylist()]
                yield set_columns(part, decoded=pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(None).cast("string")).schema)


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, and digests of the token ids and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        digits = [str(i) for i in range(len(codec.token_bytes))]
        for batch in small_batches(batches):
            rows = [(len(ids), sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()) for ids in codec.encode(batch.column("text"))]
            n, of_ids, of_text = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
