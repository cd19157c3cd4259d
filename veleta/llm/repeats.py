"""Passage-level deduplication using fixed-block anchors.

When documents are split into blocks of half the `window` length, every passage of `window` words
contains a complete block. The search therefore runs in three passes over the corpus:

1. Index the blocks as anchors, and probe the index with every block-length rolling window.
2. Extend each hit to every span of `window` words that contains it. An extension is confirmed if
   another hit has the same one. Grouping equal extensions instead of comparing hits pairwise
   keeps the work linear no matter how often a passage occurs.
3. Merge overlapping confirmed extensions into maximal repeats, and remove them.

The corpus is materialized once, in chunks of bounded size, and is never shuffled. Chunks send
packed hashes to the index buckets, whose number grows with the corpus, and the buckets reply with
the matches. A chunk sends each hash at most twice, so a common passage does not create a hot key.
"""

import math
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from veleta.llm import arrays
from veleta.llm.arrays import GOLDEN_RATIO_64, ROW_BYTES, Ragged
from veleta.llm.frames import PassthroughColumns, partition_prefix_sums
from veleta.operators.slicing import get_target_parallelism
from veleta.sources.scratch import new_scratch_path

MIN_CHUNK_BYTES = 3 << 20
# Each index bucket receives roughly this many chunks' worth of hashes.
CHUNKS_PER_BUCKET = 3

_MESSAGE_SCHEMA = "addressee long, sender long, is_anchor boolean, records binary"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, repeats array<struct<start: long, length: long>>"
)

# A window's key consists of its bucket and a tag. A tag collision only costs an extra extension,
# which is compared on 64 additional bits.
_TAG_DTYPE = np.dtype("<u4")
_EXTENSION_DTYPE = np.dtype([("tag", "<u4"), ("check", "<u8"), ("start", "<u4")])


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    text: str = "text",
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Remove every passage of at least `window` words that occurs more than once in the corpus.

    Words are delimited by ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document or in duplicate rows. A passage is removed with
    its trailing whitespace; the rest of the text is unchanged, and nulls are preserved.

    Adds `n_words`, `n_removed` and `repeats`, which holds the `start` and `length` of each removed
    span, in words of the original text. A task holds `chunk_bytes` of text plus one document at a
    time. The default comes from `choose_chunk_size`, and the value does not affect the result.
    `docs` is scanned twice, the first time to compute its size.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    passthrough = PassthroughColumns(docs)
    text_col = passthrough[text]
    size = coalesce(octet_length(text_col), lit(0)) + ROW_BYTES
    corpus_bytes = passthrough.rows.agg(F.sum(size)).first()[0] or 0
    chunk_bytes = chunk_bytes or choose_chunk_size(corpus_bytes)
    corpus = _bucket_by_chunk(passthrough.rows, size, chunk_bytes)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        4 * num_cores, math.ceil(corpus_bytes / chunk_bytes / CHUNKS_PER_BUCKET)
    )

    def load_chunk(rows: pa.Table) -> _Chunk:
        return _Chunk(rows, text_col, window, num_buckets)

    def apply_cogrouped(
        mail: DataFrame, df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        # Timestamps arrive in the session time zone but must be returned in UTC.
        arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
        return (
            df.groupBy("chunk")
            .cogroup(mail.groupBy("addressee"))
            .applyInArrow(
                lambda rows, msgs: func(load_chunk(rows), msgs).cast(arrow_schema),
                schema,
            )
        )

    def emit_windows(rows: pa.Table) -> pa.Table:
        return load_chunk(rows).anchors_and_probes()

    texts = corpus.select("chunk", "serial", text_col)
    windows = texts.groupBy("chunk").applyInArrow(emit_windows, _MESSAGE_SCHEMA)
    hits = windows.groupBy("addressee").applyInArrow(_probe_anchors, _MESSAGE_SCHEMA)
    extensions = apply_cogrouped(hits, texts, _Chunk.extensions, _MESSAGE_SCHEMA)
    confirmed = extensions.groupBy("addressee").applyInArrow(
        _find_duplicate_extensions, _MESSAGE_SCHEMA
    )
    schema = (
        f"{corpus.select(*passthrough.aliases).schema.toDDL()}, {_ADDED_COLUMNS_SCHEMA}"
    )
    deduped = apply_cogrouped(confirmed, corpus, _Chunk.without_repeats, schema)
    return passthrough.restore(deduped, "n_words", "n_removed", "repeats")


def choose_chunk_size(corpus_bytes: int) -> int:
    """Return the chunk size in bytes: 3 MB for up to about 270 GB of text, and 60 MB for 100 TB.

    Every chunk writes to every bucket. Scaling with the square root of the corpus size keeps a
    dozen or more hashes in each message row, so the shuffle stays a fixed fraction of the input.
    """
    return max(MIN_CHUNK_BYTES, 6 * math.isqrt(corpus_bytes))


def _bucket_by_chunk(df: DataFrame, size: Column, chunk_bytes: int) -> DataFrame:
    """Add `chunk` and `serial`, and bucket by chunk so that cogroups do not shuffle the rows."""
    spark = df.sparkSession
    local_chunk_id = floor(partition_prefix_sums(bytes=size)["bytes"] / chunk_bytes)
    chunk_id = shiftleft(spark_partition_id().cast("long"), 32) + local_chunk_id
    chunked = df.withColumns(
        {"chunk": chunk_id, "serial": monotonically_increasing_id()}
    )

    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    table_name = f"veleta_chunks_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "chunks")
    writer = chunked.write.bucketBy(
        min(get_target_parallelism(spark), max_buckets), "chunk"
    )
    writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        # This only drops the catalog entry: the table is external, and the plan has already
        # resolved its files and buckets.
        spark.sql(f"DROP TABLE {table_name}")


class _Chunk:
    """The documents of one chunk, flattened into a single sequence of words."""

    def __init__(self, rows: pa.Table, text: str, window: int, num_buckets: int):
        self.id = rows["chunk"][0].as_py()
        self.rows = rows.sort_by("serial").drop_columns(["chunk", "serial"])
        self.text = text
        self.window = window
        self.block = (window + 1) // 2
        self.buckets = num_buckets
        self.bytes = Ragged.of(self.rows[text].fill_null(""))
        self.words = arrays.split_words(self.bytes)
        self.counts = np.diff(self.words.edges)
        self.place = arrays.places(self.counts)
        self.words_left = np.repeat(self.counts, self.counts) - self.place

        encoded = self.words.spellings.to_binary().dictionary_encode()
        digests = map(
            xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self._digests = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        self._codes = encoded.indices.to_numpy()

    def anchors_and_probes(self) -> pa.Table:
        """Build anchor and probe messages for the index. Each anchor also acts as a probe."""
        keys = self._keys(self.block)
        is_full = self.words_left >= self.block
        is_block = self.place % self.block == 0
        anchors, probes = np.sort(keys[is_full & is_block]), np.sort(
            keys[is_full & ~is_block]
        )
        anchors, probes = (
            anchors[_mask_first_n_per_key(2, anchors)],
            probes[_mask_first_n_per_key(1, probes)],
        )
        return pa.concat_tables(
            _pack_messages(
                self.id, batch >> 32, batch.astype(_TAG_DTYPE), batch is anchors
            )
            for batch in (anchors, probes)
        )

    def extensions(self, hits: pa.Table) -> pa.Table:
        """Build messages for the full-length windows that contain a hit."""
        tags, buckets = _unpack_messages(hits, _TAG_DTYPE)
        hit_keys = buckets.astype(np.uint64) << 32 | tags
        is_hit = _is_in(self._keys(self.block), hit_keys) & (
            self.words_left >= self.block
        )
        contains_hit = _dilate_mask(is_hit[::-1], self.window - self.block + 1)[::-1]
        starts = np.flatnonzero(contains_hit & (self.words_left >= self.window))

        keys = self._keys(self.window)
        checksums = self._rolling_hashes(self.window, 1)
        starts = starts[np.lexsort((checksums[starts], keys[starts]))]
        starts = starts[_mask_first_n_per_key(2, keys[starts], checksums[starts])]
        records = np.empty(len(starts), _EXTENSION_DTYPE)
        records["tag"], records["check"], records["start"] = (
            keys[starts],
            checksums[starts],
            starts,
        )
        return _pack_messages(self.id, keys[starts] >> 32, records)

    def without_repeats(self, confirmed: pa.Table) -> pa.Table:
        """Return the chunk's rows with every window that matches a confirmed extension removed."""
        starts, _ = _unpack_messages(confirmed, _EXTENSION_DTYPE["start"])
        keys = self._keys(self.window)
        checksums = self._rolling_hashes(self.window, 1)
        is_repeat = _is_in(keys, keys[starts]) & _is_in(checksums, checksums[starts])
        is_removed = _dilate_mask(
            is_repeat & (self.words_left >= self.window), self.window
        )
        run_starts, run_ends = arrays.runs(is_removed, self.words.edges)

        offsets = np.searchsorted(run_starts, self.words.edges)
        spans = pa.StructArray.from_arrays(
            [self.place[run_starts], run_ends - run_starts], ["start", "length"]
        )
        updated_columns = {
            self.text: self._cut(run_starts, run_ends, offsets),
            "n_words": self.counts,
            "n_removed": np.diff(
                arrays.lengths_to_offsets(run_ends - run_starts)[offsets]
            ),
            "repeats": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
        }
        return pa.table(
            dict(zip(self.rows.column_names, self.rows.columns)) | updated_columns
        )

    def _cut(
        self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> pa.ChunkedArray:
        data, text_offsets = self.bytes
        next_word_starts = np.append(self.words.starts, len(data))[ends]
        byte_starts = self.words.starts[starts]
        byte_ends = np.minimum(
            next_word_starts, np.repeat(text_offsets[1:], np.diff(offsets))
        )
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        remaining = Ragged(
            data[keep_mask],
            text_offsets - arrays.lengths_to_offsets(byte_ends - byte_starts)[offsets],
        )
        original = self.rows[self.text]
        texts = remaining.to_binary().view(pa.string()).cast(original.type)
        return pc.if_else(original.is_null(), original, texts)

    def _keys(self, width: int) -> np.ndarray:
        """Return the key of the window at each word: bucket (high 32 bits) and tag (low 32)."""
        hashes = self._rolling_hashes(width, 0)
        return (hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF

    def _rolling_hashes(self, width: int, half: int) -> np.ndarray:
        """Compute a polynomial rolling hash of the `width` words starting at each word.

        `half` selects which 64-bit half of the word digests to use.
        """
        n_words = len(self._codes)
        prefix_sums = np.zeros(n_words + width, np.uint64)
        terms = self._digests[self._codes, half] * np.cumprod(
            np.full(n_words, GOLDEN_RATIO_64)
        )
        np.cumsum(terms, out=prefix_sums[1 : n_words + 1])
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        return (prefix_sums[width:] - prefix_sums[:n_words]) * np.cumprod(
            np.full(n_words, inverse)
        )


def _probe_anchors(mail: pa.Table) -> pa.Table:
    """Reply to each chunk with its tags that match an anchor and occur more than once."""
    tags, senders = _unpack_messages(mail, _TAG_DTYPE)
    anchors = np.sort(
        Ragged.of(mail["records"].filter(mail["is_anchor"]), _TAG_DTYPE).values
    )
    matches = np.flatnonzero(_is_in(tags, anchors))
    matched_tags = np.sort(tags[matches])
    hits = matches[
        _is_in(tags[matches], matched_tags[~_mask_first_n_per_key(1, matched_tags)])
    ]
    return _pack_messages(mail["addressee"][0].as_py(), senders[hits], tags[hits])


def _find_duplicate_extensions(mail: pa.Table) -> pa.Table:
    """Reply to each chunk with the start positions of its extensions that occur more than once."""
    records, senders = _unpack_messages(mail, _EXTENSION_DTYPE)
    order = np.lexsort((records["tag"], records["check"]))
    is_repeat = ~_mask_first_n_per_key(
        1, records["check"][order], records["tag"][order]
    )
    duplicates = np.sort(order[is_repeat | np.roll(is_repeat, -1)])
    return _pack_messages(
        mail["addressee"][0].as_py(), senders[duplicates], records["start"][duplicates]
    )


def _pack_messages(
    sender: int, recipients: np.ndarray, records: np.ndarray, is_anchor: bool = False
) -> pa.Table:
    """Pack consecutive records with the same recipient into one message row."""
    run_starts = np.flatnonzero(_mask_first_n_per_key(1, recipients))
    return pa.table(
        {
            "addressee": recipients[run_starts].astype(np.int64),
            "sender": np.full(len(run_starts), sender),
            "is_anchor": np.full(len(run_starts), is_anchor),
            "records": Ragged(records, np.append(run_starts, len(records))).to_binary(),
        }
    )


def _unpack_messages(mail: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack message rows into parallel arrays of records and senders."""
    records = Ragged.of(mail["records"], dtype)
    return records.values, np.repeat(mail["sender"].to_numpy(), records.lengths)


def _mask_first_n_per_key(n: int, *keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first `n` entries of each run of equal values in sorted keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[n:] = np.any([key[n:] != key[:-n] for key in keys], axis=0)
    return mask


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true entry forward to cover `width` positions, including its own."""
    indices = np.arange(len(mask))
    return np.maximum.accumulate(np.where(mask, indices + width, 0)) > indices
