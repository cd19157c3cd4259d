"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from veleta.llm import arrays
from veleta.llm.arrays import Ragged, WordCache
from veleta.llm.frames import PassthroughColumns, apply_text_kernel

ID_BYTES = 4

_WORDS_PER_CALL = 256
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    text_col: str = "text",
    ignores_spacing: bool = False,
) -> DataFrame:
    """Explode each text into one row per piece: `piece` (zero-based), `start`, `length` and `ids`.

    Each document is encoded with a `tokenizers` file, without special tokens, and terminated with
    `end_id`. A null or empty text yields only `end_id`. Every piece except a document's last has
    `max_tokens` tokens. `ids` packs them as little-endian uint32 values, and `start` is the piece's
    token offset within the document.

    Set `ignores_spacing` if the tokenizer drops whitespace, never merges across it and never merges
    a letter with the punctuation that follows. Each task then encodes a word only once, which is
    several times faster and gives the same ids.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for texts in batches:
            encode = encode or _build_encoder(tokenizer_json, ignores_spacing)
            yield _cut(encode(texts), max_tokens, end_id)

    passthrough = PassthroughColumns(docs)
    pieces = posexplode(
        apply_text_kernel(passthrough[text_col], kernel, "array<binary>")
    )
    pieces_df = passthrough.rows.select("*", pieces.alias("piece", "ids")).withColumns(
        {
            "start": col("piece").cast("long") * max_tokens,
            "length": expr(f"length(ids) div {ID_BYTES}"),
        }
    )
    return passthrough.restore(pieces_df, "piece", "start", "length", "ids").drop(
        text_col
    )


def _build_encoder(
    tokenizer_json: str, ignores_spacing: bool
) -> Callable[[pa.Array], Ragged]:
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not ignores_spacing:
        return partial(_encode, tokenizer)
    cache = WordCache(partial(_encode_words, tokenizer))

    def encode_by_word(texts: pa.Array) -> Ragged:
        data = Ragged.of(texts)
        punct_idx = np.flatnonzero(_IS_PUNCTUATION[data.values])
        words = arrays.split_words(
            data, breaks=punct_idx[_IS_LETTER[data.values[punct_idx - 1]]]
        )
        return cache.ids(words.spellings, words.edges)

    return encode_by_word


def _encode(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> Ragged:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    offsets = arrays.lengths_to_offsets([*map(len, ids)])
    return Ragged(np.fromiter(chain.from_iterable(ids), np.int32), offsets)


def _encode_words(tokenizer: tokenizers.Tokenizer, spellings: pa.Array) -> Ragged:
    """Encode words in batches, using token offsets to map each token back to its word."""
    words = spellings.cast(pa.string()).to_numpy(zero_copy_only=False)
    word_starts = arrays.lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    ids, token_starts = [], []
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch_text = " ".join(words[batch_start : batch_start + _WORDS_PER_CALL])
        encoded = tokenizer.encode(batch_text, add_special_tokens=False)
        ids += encoded.ids
        token_starts.append(
            word_starts[batch_start]
            + np.array([start for start, _ in encoded.offsets], np.int64)
        )
    return Ragged(
        np.array(ids, np.int32),
        np.searchsorted(np.concatenate(token_starts), word_starts),
    )


def _cut(ids: Ragged, max_tokens: int, end_id: int) -> pa.Array:
    terminated_ids = np.insert(ids.values, ids.edges[1:], end_id).astype("<u4")
    lengths = ids.lengths + 1
    piece_counts = -(-lengths // max_tokens)
    starts = (
        np.repeat(arrays.lengths_to_offsets(lengths)[:-1], piece_counts)
        + arrays.places(piece_counts) * max_tokens
    )
    pieces = Ragged(terminated_ids, np.append(starts, len(terminated_ids))).to_binary()
    return pa.ListArray.from_arrays(
        pa.array(arrays.lengths_to_offsets(piece_counts), pa.int32()), pieces
    )
