"""Batches of texts as flat NumPy arrays, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at a time. Working arrays take a few dozen times as much.
SLICE_BYTES = 2 << 20
# What a row costs beside its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 256
# 2^64 divided by the golden ratio: an odd multiplier that spreads any key over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Rows of unequal length: row i is `values[edges[i]:edges[i + 1]]`."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, binary: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """A string or binary array without nulls, its bytes read as `dtype`."""
        binary = binary.cast(pa.large_binary())
        if isinstance(binary, pa.ChunkedArray):
            binary = binary.combine_chunks()
        if not len(binary):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = binary.buffers()
        edges = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]].view(dtype)
        return cls(values, (edges - edges[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.edges)

    def to_binary(self) -> pa.Array:
        """Each row as the bytes of its values."""
        offsets = pa.array(self.edges * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.edges) - 1, [None, offsets, data]
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.edges, pa.int32()), self.values)


class WordSpans(NamedTuple):
    """Where words lie in a batch of texts. Text i has the words `edges[i]` to `edges[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    spellings: Ragged


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin, and where the last one ends."""
    edges = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=edges[1:])
    return edges


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each value, for rows of these lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """The place of each value in its row, for rows of these lengths."""
    edges = lengths_to_offsets(lengths)
    return np.arange(edges[-1]) - np.repeat(edges[:-1], lengths)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of the array, each of at most `size` bytes plus one whole text."""
    before = lengths_to_offsets(Ragged.of(texts).lengths + ROW_BYTES)[:-1]
    firsts = np.flatnonzero(np.diff(before // size, prepend=-1))
    for first, last in pairwise([*firsts, len(texts)]):
        yield texts[first:last]


def to_code_points(texts: pa.Array) -> Ragged:
    """The characters of each text."""
    wide = str(Ragged.of(texts).values, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(wide, "<u4"), lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    )


def runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that stay within one row."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[edges] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


def split_words_by_mask(
    texts: Ragged, inside: np.ndarray, breaks: np.ndarray | None = None
) -> WordSpans:
    """The words formed by the values marked `inside`, divided further at any `breaks`."""
    starts, ends = runs(
        inside, texts.edges if breaks is None else np.append(texts.edges, breaks)
    )
    spellings = Ragged(texts.values[inside], lengths_to_offsets(ends - starts))
    return WordSpans(starts, ends, np.searchsorted(starts, texts.edges), spellings)


def split_words(texts: Ragged, breaks: np.ndarray | None = None) -> WordSpans:
    """Words as runs of bytes other than the space and the controls from tab to carriage return."""
    data = texts.values
    return split_words_by_mask(
        texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), breaks
    )


class WordCache:
    """Token ids of texts from those of their words, encoding each spelling only once.

    `encode` takes spellings as a binary array and gives their ids. The cache starts afresh when it
    takes up more than `size` bytes.
    """

    _ENTRY_BYTES = 120

    def __init__(self, encode: Callable[[pa.Array], Ragged], size: int = 80 << 20):
        self._encode, self._size = encode, size
        self._clear()

    def ids(self, spellings: Ragged, edges: np.ndarray) -> Ragged:
        """The ids of each text, whose words are `edges[i]` to `edges[i + 1]` of `spellings`."""
        if self._used > self._size:
            self._clear()
        coded = spellings.to_binary().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        entries = np.fromiter(map(self._entry_of.get, distinct, repeat(-1)), np.int64)
        if len(new := np.flatnonzero(entries < 0)):
            unseen = coded.dictionary.take(new)
            added = self._encode(unseen).to_binary()
            entries[new] = len(self._ids) + np.arange(len(new))
            self._entry_of.update(zip(distinct[new], entries[new].tolist()))
            self._ids = pa.concat_arrays([self._ids, added])
            self._used += unseen.nbytes + added.nbytes + self._ENTRY_BYTES * len(new)
        by_word = Ragged.of(self._ids.take(entries).take(coded.indices), np.int32)
        return Ragged(by_word.values, by_word.edges[edges])

    def _clear(self) -> None:
        self._entry_of, self._ids, self._used = {}, pa.array([], pa.binary()), 0


class FixedSizeCache:
    """A cache of fixed size for a function of non-negative integers, read an array at a time."""

    def __init__(
        self, compute: Callable[[np.ndarray], np.ndarray], dtype, bits: int = 20
    ):
        self._compute = compute
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.zeros(1 << bits, dtype)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        values = self._values[slots]
        missed = np.flatnonzero(self._keys[slots] != keys)
        if len(missed):
            new, which = np.unique(keys[missed], return_inverse=True)
            computed = self._compute(new)
            values[missed] = computed[which]
            free, first = np.unique(self._slots(new), return_index=True)
            self._keys[free], self._values[free] = new[first], computed[first]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
