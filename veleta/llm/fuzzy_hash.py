"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last eight bytes triggers a chunk boundary about once per block size.
Boundaries depend on local content, so an edit changes only the chunks it touches. Each chunk adds
two characters to a signature. The format is `block size:signature:signature at twice that size`,
which allows texts of somewhat different lengths to be compared at a common block size.

Repetitive text would trigger a boundary in every period or never. To handle this, consecutive
duplicate triggers are ignored and chunk length is capped, as in content-defined chunking.
"""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from veleta.llm import arrays
from veleta.llm.arrays import GOLDEN_RATIO_64, Ragged
from veleta.llm.frames import sanitize_text

WINDOW_BYTES = 8
# The block size starts at the smallest power of two expected to give at most USUAL_CHUNKS chunks.
# It doubles while a text exceeds MAX_TRIGGERS, so signatures cover the full text and stay short.
MIN_BLOCK_BYTES = 4
USUAL_CHUNKS = 64
MAX_TRIGGERS = 224
MAX_CHUNK_BLOCKS = 4

_SLICE_BYTES = 1 << 18
# The Base64 alphabet.
_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "u1"
)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text without truncation. Null or empty text returns `4::`."""

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunks = map(_compute_fingerprints, arrays.iter_slices(texts, _SLICE_BYTES))
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return fingerprint_udf(sanitize_text(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is `1 - edit distance / combined signature length`, maximised over the common block
    sizes. Identical fingerprints score 1, and fingerprints with no common block size score 0.
    """

    @arrow_udf("double")
    def similarity_udf(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, lefts.to_pylist(), rights.to_pylist()),
            pa.float64(),
        )

    return similarity_udf(left, right)


def _compute_fingerprints(batch: pa.Array) -> pa.Array:
    texts = Ragged.of(batch)
    initial_sizes = 1 << np.frexp(np.maximum(texts.lengths - 1, 0) // USUAL_CHUNKS)[
        1
    ].astype(np.int64)
    block_sizes = np.maximum(initial_sizes, MIN_BLOCK_BYTES)
    hashes = _rolling_hashes(texts)
    while True:
        boundaries = _find_chunk_boundaries(texts, hashes, block_sizes)
        exceeds_max_triggers = (
            np.diff(np.searchsorted(boundaries, texts.edges)) > MAX_TRIGGERS
        )
        if not exceeds_max_triggers.any():
            break
        block_sizes[exceeds_max_triggers] *= 2
    fine = _compute_signatures(texts, boundaries, block_sizes)
    coarse = _compute_signatures(
        texts, _find_chunk_boundaries(texts, hashes, 2 * block_sizes), 2 * block_sizes
    )
    return pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), fine, coarse, ":"
    )


def _rolling_hashes(texts: Ragged) -> np.ndarray:
    """Compute a 32-bit hash of the sliding window that starts at each byte offset."""
    num_windows = max(len(texts.values) - WINDOW_BYTES + 1, 0)
    windows = np.ndarray(num_windows, "<u8", texts.values, strides=1)
    return ((windows + 1) * GOLDEN_RATIO_64 >> 32).astype(np.uint32)


def _find_chunk_boundaries(
    texts: Ragged, hashes: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return the hash-triggered chunk end offsets inside each text, given its block size."""
    thresholds = np.repeat(((1 << 32) // block_sizes).astype(np.uint32), texts.lengths)
    starts = np.flatnonzero(hashes < thresholds[: len(hashes)])
    text_ids = np.searchsorted(texts.edges, starts, "right")
    in_bounds = starts + WINDOW_BYTES < texts.edges[text_ids]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    is_new_trigger = np.diff(text_ids << 32 | hashes[starts], prepend=0) != 0
    return starts[is_new_trigger] + WINDOW_BYTES


def _compute_signatures(
    texts: Ragged, boundaries: np.ndarray, block_sizes: np.ndarray
) -> pa.Array:
    offsets = np.union1d(boundaries, texts.edges)
    data = texts.values.tobytes()
    max_lengths = (
        MAX_CHUNK_BLOCKS
        * block_sizes[np.searchsorted(texts.edges, offsets[:-1], "right") - 1]
    )
    num_chunks = -(-np.diff(offsets) // max_lengths)
    starts = np.repeat(offsets[:-1], num_chunks) + arrays.places(
        num_chunks
    ) * np.repeat(max_lengths, num_chunks)

    chunk_offsets = [*starts.tolist(), len(data)]
    chunks = map(data.__getitem__, map(slice, chunk_offsets, chunk_offsets[1:]))
    hashes = np.fromiter(map(crc32, chunks), np.uint64) * GOLDEN_RATIO_64 >> 52
    digits = _BASE64_ALPHABET[np.column_stack([hashes >> 6, hashes & 63]).ravel()]
    return (
        Ragged(digits, 2 * np.searchsorted(starts, texts.edges))
        .to_binary()
        .cast(pa.string())
    )


def _compute_similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    pairs = [
        (left_sigs[size], right_sigs[size])
        for size in left_sigs.keys() & right_sigs.keys()
    ]
    return max(
        (1 - edit_distance(a, b) / (len(a) + len(b)) for a, b in pairs), default=0.0
    )


def _parse_fingerprint(serialized: str) -> dict[int, memoryview]:
    size, fine, coarse = serialized.encode().split(b":")
    return {
        int(size): memoryview(fine).cast("H"),
        2 * int(size): memoryview(coarse).cast("H"),
    }


def edit_distance(left, right) -> int:
    """Compute the insertion/deletion distance with a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks = {}
    for position, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for item in right:
        if matched := unmatched & match_masks.get(item, 0):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
