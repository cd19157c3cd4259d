"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from veleta.llm import arrays, hamming
from veleta.llm.arrays import Ragged
from veleta.llm.frames import PassthroughColumns, apply_text_kernel
from veleta.operators.components import with_component
from veleta.operators.slicing import prepare_for_skew_join
from veleta.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Shingles are consecutive words, ASCII-lowercased, joined by a space and hashed with XXH64.
    Duplicate shingles count each time. Text shorter than `shingle_words` forms a single shingle,
    and null or blank text returns 0.
    """
    return apply_text_kernel(
        text, partial(_compute_fingerprints, width=shingle_words), "long", 1 << 20
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and the `component_id` of its group.

    Documents are linked if the Hamming distance of their fingerprints is at most `max_distance`.
    Each group is a connected component, labeled with its smallest id, or null if all its ids are
    null. Fingerprints are deduplicated before the search, so each is searched only once.
    """
    fingerprint = simhash(text, shingle_words).alias("print")
    fingerprints = materialize(docs.select(col(doc_id).alias("doc_id"), fingerprint))
    members = materialize(_find_components(fingerprints, "doc_id", max_distance))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    # Use sort-merge joins: each side has a row for nearly every document and is many times larger
    # in memory than on disk.
    labels = members.drop("doc_id").join(
        prepare_for_skew_join(component_ids).hint("merge"), "component"
    )
    labeled = fingerprints.join(labels.hint("merge"), "print")
    return labeled.select("doc_id", col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    text and then by the other columns.
    """
    passthrough = PassthroughColumns(docs)
    id_col = col(passthrough[doc_id])
    text_col = passthrough[text]
    row_key = struct(
        id_col.isNull().alias("last"), id_col, xxhash64(text_col).alias("hash")
    )
    fingerprint = simhash(text_col, shingle_words).alias("print")
    fingerprints = materialize(
        passthrough.rows.select(row_key.alias("identity"), fingerprint)
    )
    groups = _find_components(fingerprints, "identity", max_distance).groupBy(
        "component"
    )
    canonical_keys = groups.agg(F.min("identity").alias("identity"))

    # Cast to the exact materialized type so the window and the join share one shuffle of the texts.
    keyed = passthrough.rows.withColumn(
        "identity", row_key.cast(fingerprints.schema["identity"].dataType)
    )
    tiebreaker = to_json(
        struct(*[name for name in passthrough.aliases if name != text_col])
    )
    # Spark keeps only the top row per key within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    deduped = keyed.withColumn("copy", row_number).filter(col("copy") == 1)
    return passthrough.restore(deduped.join(canonical_keys.hint("merge"), "identity"))


def _find_components(df: DataFrame, label_col: str, max_distance: int) -> DataFrame:
    """Return each distinct `print` with its minimum `label_col` and its connected `component`."""
    fingerprints = materialize(
        df.groupBy("print").agg(F.min(label_col).alias(label_col))
    )
    return with_component(
        fingerprints, "print", hamming.find_hamming_edges(fingerprints, max_distance)
    )


def _compute_fingerprints(
    batches: Iterator[pa.Array], width: int
) -> Iterator[pa.Array]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    for texts in batches:
        hashes, counts = _hash_shingles(arrays.split_words(Ragged.of(texts)), width)
        offsets = 256 * arrays.lengths_to_row_indices(counts)
        bit_counts = [
            np.bincount(offsets + byte, minlength=256 * len(texts))
            .reshape(-1, 256)
            .astype(float)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > counts[:, None]
        yield pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _hash_shingles(
    words: arrays.WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the number of shingles per text."""
    word_bytes, word_offsets = words.spellings
    joined = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes().lower()
    joined_offsets = word_offsets + np.arange(len(word_offsets))
    word_counts = np.diff(words.edges)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = np.repeat(words.edges[:-1], shingle_counts) + arrays.places(shingle_counts)
    ends = (
        joined_offsets[
            starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        ]
        - 1
    )
    shingles = map(
        joined.__getitem__, map(slice, joined_offsets[starts].tolist(), ends.tolist())
    )
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8"),
        shingle_counts,
    )
