"""NumPy and Arrow helpers for processing texts within a task, in chunks small enough to fit in the CPU cache."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts tokenized into a flat, dictionary-encoded array of words.

    ``ids`` holds each word's index in ``vocabulary``, and ``owner`` holds the index of its source text. Text ``i``
    has ``counts[i]`` words, starting at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        ids = encoded.indices.to_numpy()
        empty_positions = np.flatnonzero(ids == self.vocabulary.index("").as_py())
        raw_offsets = tokens.offsets.to_numpy()
        self.ids = np.delete(ids, empty_positions).astype(np.int64)
        self.offsets = raw_offsets - np.searchsorted(empty_positions, raw_offsets)
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up each word's value in an array aligned with the vocabulary."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        sums = np.zeros(len(self.counts), np.int64)
        sums[self.counts > 0] = np.add.reduceat(
            word_values, self.offsets[:-1][self.counts > 0], dtype=np.int64
        )
        return sums

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        vocab_bytes = to_utf8_bytes(self.vocabulary)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word windows that lie within a single text."""
        end_text_indices = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` unsigned ``values``, preserving the input dtype."""
    num_windows = max(len(values) - length + 1, 0)
    multiplier = HASH_MULTIPLIER.astype(values.dtype)
    hashes = np.zeros(num_windows, values.dtype)
    for offset in range(length):
        hashes += values[offset : offset + num_windows]
        hashes *= multiplier
    return hashes


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert each text to UTF-8 bytes, which can be tokenized into words with ``split()``."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def word_start_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_ranges(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, stop)`` row for each maximal run of true values in ``mask``."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than ``np.unique`` for high-cardinality integers."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes without splitting any text."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Rechunk batches sorted by ``keys`` into tables of about ``chunk_bytes`` of ``text``, keeping groups intact."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        if not len(table):
            continue
        boundaries = find_run_boundaries(*[table[key].to_numpy() for key in keys])
        sizes = np.add.reduceat(
            pc.binary_length(table["text"]).to_numpy(), boundaries[:-1], dtype=np.int64
        )
        chunks = [
            table[boundaries[part.start] : boundaries[part.stop]]
            for part in slices(sizes, chunk_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
