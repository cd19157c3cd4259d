"""Predefined corpus queries over the `documents` and `pages` tables in a data directory.

Tokenizer files are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    unhex,
)

from veleta.llm import (
    language,
    packing,
    piece_codec,
    quality,
    repeats,
    sharding,
    simhash,
    warc,
)
from veleta.llm.frames import WHITESPACE_CHARS, sanitize_text, with_struct_fields
from veleta.llm.piece_model import PieceModel
from veleta.llm.token_counts import count_tokens
from veleta.llm.token_pieces import tokenize_into_pieces
from veleta.sources.scratch import new_scratch_path

NUM_SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the tokenizer directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with its `doc_id` and CRC-32."""
    path = tokenizer_path(PACKING_TOKENIZER)
    texts = docs.select("doc_id", "text")
    pieces = tokenize_into_pieces(
        texts, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, ignores_spacing=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, co-locating identical texts.

    Texts are ordered by digest, which also randomizes the corpus order. Each row counts as its text
    plus 16 bytes of overhead. Adding a shard moves the boundaries, so `grown_shard` is always null.
    """
    text_bytes = sanitize_text("text").cast("binary")
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes) + 16).cast("long").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    sharded = sharding.assign_shards(docs, NUM_SHARDS, "digest", "size", ["doc_id"])
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35 or more words; return word counts and a digest of the remaining text."""
    deduped = repeats.remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    # The pattern skips single spaces, which are already normalized.
    normalized = regexp_replace(
        sanitize_text("text"), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back with verification, and build a page index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir)).drop("url")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = piece_codec.encode_with_roundtrip_check(
        "text", PieceModel(tokenizer_path(PIECE_MODEL))
    )
    docs = with_struct_fields(read_documents(spark, data_dir), encoded)
    return docs.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 4,096-token context."""
    n_tokens = count_tokens("text", PieceModel(tokenizer_path(PIECE_MODEL))).alias(
        "n_tokens"
    )
    n_bytes = octet_length(sanitize_text("text")).cast("long").alias("n_bytes")
    counts = read_documents(spark, data_dir).select("doc_id", n_bytes, n_tokens)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the 25% marked `held_out`."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    predictions = language.identify(docs, language.train(docs.filter(~col("held_out"))))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality score and whether it passes the filter."""
    metrics = quality.measure(read_documents(spark, data_dir).select("doc_id", "text"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = quality.score_quality(metrics.drop("text"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's position."""
    pieces = training_pieces(read_documents(spark, data_dir))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)
