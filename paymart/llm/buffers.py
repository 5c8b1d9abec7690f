"""Texts of an Arrow batch as NumPy arrays: bytes, words and rolling hashes.

A batch of texts arrives in a task as one UTF-8 buffer with offsets. The helpers
here find the words of all its texts at once and hash any run of consecutive
words in constant time, so that no Python code runs per word.

A word is a longest run of characters other than space and the control
characters 0x09 to 0x0D. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once, which take some fifty times as much memory meanwhile. A longer text is a block of its own.
BLOCK_BYTES = 1 << 18
#: Bytes of text in the pieces that a batch is cut into.
BATCH_BYTES = 1 << 24

_rng = np.random.default_rng(20_240_601)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """step**i and its inverse modulo 2**64 for i up to ``size``."""
    if step not in _powers or len(_powers[step][0]) <= size:
        n = max(size + 1, BLOCK_BYTES + 1)
        tables = []
        for base in (step, pow(step, -1, 2**64)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        if size > BATCH_BYTES:  # too large to keep in every worker
            return tables[0], tables[1]
        _powers[step] = (tables[0], tables[1])
    return _powers[step]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its count, one range after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sequences:
    """Hashes of runs of consecutive elements, from the hashes of the elements."""

    def __init__(self, elements: np.ndarray, step: int = _WORD_STEP):
        up, self._down = _power_tables(step, len(elements))
        self._sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(elements * up[: len(elements)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each run [start, end); equal runs get equal hashes."""
        return scramble((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


class Block:
    """Some texts of a batch: their bytes, and where each text and word lies."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, first_row: int):
        self.data, self.text_offsets, self.first_row = data, text_offsets, first_row
        self.n_texts = len(text_offsets) - 1
        solid = ~_IS_SPACE[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = text_offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        begins[inner] |= solid[inner]
        ends[inner - 1] |= solid[inner - 1]
        self.word_starts = np.flatnonzero(begins)
        self.word_ends = np.flatnonzero(ends) + 1
        #: The words of text i are word_offsets[i] up to word_offsets[i + 1].
        self.word_offsets = np.searchsorted(self.word_starts, text_offsets)

    def word_hashes(self) -> np.ndarray:
        return Sequences(_BYTE_CODES[self.data], _BYTE_STEP).hashes(self.word_starts, self.word_ends)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, offsets): the hashes of each text's runs of ``length`` words.

        A text with fewer words has one shingle of all its words, one without
        words has none. Those of text i are offsets[i] up to offsets[i + 1].
        """
        n_words = np.diff(self.word_offsets)
        counts = np.where(n_words >= length, n_words - length + 1, np.minimum(n_words, 1))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(offsets[-1]) + np.repeat(self.word_offsets[:-1] - offsets[:-1], counts)
        ends = np.minimum(starts + length, np.repeat(self.word_offsets[1:], counts))
        return Sequences(self.word_hashes()).hashes(starts, ends), offsets


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets; a null text has no bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), at


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a batch into blocks of whole texts of about ``most_bytes`` together."""
    data, offsets = text_bytes(texts)
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield Block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``most_bytes`` of text, which bounds what a task holds beside them."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with new columns, which take the place of those with the same names, as ``withColumn`` does."""
    names = [next((c for c in columns if c.lower() == n.lower()), n) for n in batch.schema.names]
    own = dict(zip(names, batch.columns)) | columns
    return pa.RecordBatch.from_arrays(list(own.values()), list(own))


def mapped(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Make a function of one batch fit for ``mapInArrow``, in pieces of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield function(batch)

    return run
