"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from dataclasses import dataclass
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa

# A word is a run of bytes of the same class; class 0 marks delimiters.
WHITESPACE_SPLIT_TABLE = bytes(chr(byte) not in whitespace for byte in range(256))
PUNCTUATION_SPLIT_TABLE = bytes(
    WHITESPACE_SPLIT_TABLE[byte] + (chr(byte) in punctuation) for byte in range(256)
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one list per text, stored as flat values and list lengths."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert from an Arrow list array, treating nulls as empty lists."""
        counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), counts)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting values as signed integers for Spark."""
        offsets = pa.array(np.append(self.starts, len(self.values)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.values.view(f"i{self.values.itemsize}")
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text's values."""
        return np.cumsum(self.counts) - self.counts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each text's values."""
        return np.split(self.values, np.cumsum(self.counts))[:-1]


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert an integer matrix to an Arrow array with one list per row."""
    return Ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation with strong avalanche behaviour."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def random_bits(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across NumPy versions."""
    return mix64(
        mix64(np.array([seed], np.uint64))
        + np.arange(1, count + 1, dtype="u8") * _GOLDEN_GAMMA
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def words(texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE) -> Ragged:
    """Hash each text's words in order, after ASCII lowercasing. Null texts have no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    byte_classes = np.frombuffer(joined.translate(split_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    word_runs = np.flatnonzero(byte_classes[boundaries] != 0)
    starts = boundaries[word_runs]
    text_ends = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    hashes = _hash_byte_runs(joined, starts, boundaries[word_runs + 1] - starts)
    return Ragged(hashes, np.diff(np.searchsorted(starts, text_ends)))


def _hash_byte_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte runs in 8-byte blocks. `data` needs 7 bytes of padding after the last run."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view("u8")
    long_runs = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_runs] - 1) // 8
    run_ids = np.repeat(long_runs, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        windows[starts[run_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[run_ids] - offsets, 8)]
    )
    np.add.at(hashes, run_ids, mix64(mix64(tails) + offsets.view("u8") * _GOLDEN_GAMMA))
    return mix64(hashes)


def ngrams(tokens: Ragged, n: int) -> Ragged:
    """Hash each text's word n-grams. Texts under `n` words yield one n-gram, or none if empty."""
    starts = tokens.starts + n * np.arange(len(tokens.counts))
    length = len(tokens.values) + n * len(starts)
    padded = np.zeros(length + n, np.uint64)
    padded[concat_ranges(starts, tokens.counts)] = tokens.values
    hashes = padded[:length].copy()
    for offset in range(1, n):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : length + offset]
    counts = np.maximum(tokens.counts - n + 1, tokens.counts > 0)
    return Ragged(mix64(hashes[concat_ranges(starts, counts)]), counts)


def count_values(ragged: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct values in ascending order, and their per-text frequencies."""
    ordered = Ragged(ragged.values.copy(), ragged.counts)
    for values in ordered.lists():
        values.sort()
    is_run_start = np.ones(len(ordered.values) + 1, bool)
    is_run_start[1:-1] = ordered.values[1:] != ordered.values[:-1]
    is_run_start[ordered.starts] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(np.searchsorted(run_starts, np.cumsum(ragged.counts)), prepend=0)
    return Ragged(ordered.values[run_starts[:-1]], counts), np.diff(run_starts)


def build_shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the distinct hashes of each text's `size`-word shingles, in ascending order."""
    return count_values(ngrams(words(texts), size))[0]
