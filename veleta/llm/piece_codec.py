"""SentencePiece encoding (using batched Viterbi search) and decoding.

Each task segments each distinct word once. Words of equal length are processed together, one
character per step. The hashes of substrings ending at that position are looked up in the sorted
piece hashes, and a single argmax selects each word's best last piece as its backpointer.

For a unigram model, the best path has the highest total score. BPE scores only define merge order,
but the BPE result is the unique path in which every adjacent pair of pieces, encoded in isolation,
yields the same two pieces. Scoring all other transitions as -inf makes the search exact for BPE too.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from veleta.llm import arrays
from veleta.llm.arrays import GOLDEN_RATIO_64, FixedSizeCache, Ragged, WordCache
from veleta.llm.frames import apply_text_kernel
from veleta.llm.piece_model import SPACE_MARK, PieceModel

# Sentinel for a missing piece. Arrays indexed by ID reserve their last entry for it.
_NULL_ID = -1
_MAX_UTF8_BYTES = 4
_DECODE_BATCH_ROWS = 256


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text to the same IDs as SentencePiece. Null or empty text yields no IDs."""
    encoder = _Encoder(model)

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for _, ids in encoder.encode_all(batches))

    return apply_text_kernel(text, kernel, "array<int>")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token IDs to text. A null array returns null.

    Control IDs are skipped. Null or out-of-vocabulary IDs decode as the unknown piece, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(model)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield decoder.decode(batch[start : start + _DECODE_BATCH_ROWS])

    return decode_udf(ids)


def encode_with_roundtrip_check(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of `ids` (as in `encode`) and `lossless` (whether they decode to the input).

    The round trip is lossy if normalisation changes the text or it contains the space mark U+2581.
    """
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, ids in encoder.encode_all(batches):
            lossless = pc.equal(decoder.decode(ids), texts)
            yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return apply_text_kernel(text, kernel, "ids array<int>, lossless boolean")


class _Encoder:
    def __init__(self, model: PieceModel):
        self.model = model
        self.merges = _MergeHistories(model) if model.is_bpe else None
        vocab = self.merges.reachable if self.merges else model.ids
        ids = np.array(list(vocab.values()))
        self.scores = np.full(model.size + 1, -np.inf)
        self.scores[ids] = [model.scores[piece] for piece in vocab]
        self.lengths = np.ones(model.size + 1, np.int64)
        self.lengths[ids] = [len(piece) for piece in vocab]

        self.powers = GOLDEN_RATIO_64 ** np.arange(
            self.lengths.max() + 1, dtype=np.uint64
        )
        code_points = arrays.to_code_points(pa.array(list(vocab)))
        exponents = np.repeat(
            code_points.lengths - 1, code_points.lengths
        ) - arrays.places(code_points.lengths)
        terms = (code_points.values + 1) * self.powers[exponents]
        self.hashes = np.zeros(model.size + 1, np.uint64)
        self.hashes[ids] = np.add.reduceat(terms, code_points.edges[:-1])
        self.keyed_ids = ids[np.argsort(self.hashes[ids])]
        self.keys = self.hashes[self.keyed_ids]

    def encode_all(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield each batch of texts with its lists of token IDs."""
        is_valid_pair = FixedSizeCache(self._stay_apart, bool) if self.merges else None
        word_cache = WordCache(
            lambda words: self._encode_words(Ragged.of(words, "<u4"), is_valid_pair)
        )
        for texts in batches:
            code_points, offsets = self.model.normalized(texts)
            starts = self.model.word_starts(
                Ragged(self.model.symbols(code_points), offsets)
            )
            words = Ragged(code_points, np.append(starts, len(code_points)))
            yield texts, word_cache.ids(
                words, np.searchsorted(starts, offsets)
            ).to_list()

    def _encode_words(
        self, words: Ragged, is_valid_pair: FixedSizeCache | None
    ) -> Ragged:
        lengths = words.lengths
        # An out-of-vocabulary character forms its own word and needs space for byte fallback.
        offsets = arrays.lengths_to_offsets(np.maximum(lengths, _MAX_UTF8_BYTES))
        ids = np.full(offsets[-1], _NULL_ID, np.int32)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            positions = np.arange(length)[:, None]
            backpointers = self._viterbi(
                words.values[words.edges[indices] + positions], is_valid_pair
            )
            ids[offsets[indices] + positions] = self._best_paths(backpointers)
        for i in np.flatnonzero((lengths == 1) & (ids[offsets[:-1]] == _NULL_ID)):
            utf8 = chr(words.values[words.edges[i]]).encode()
            ids[offsets[i] : offsets[i] + len(utf8)] = [
                self.model.byte_ids[byte] for byte in utf8
            ]
        valid_indices = np.flatnonzero(ids != _NULL_ID)
        return Ragged(ids[valid_indices], np.searchsorted(valid_indices, offsets))

    def _viterbi(
        self, code_points: np.ndarray, is_valid_pair: FixedSizeCache | None
    ) -> np.ndarray:
        """Return the last piece on the best path for each prefix (row) of each word (column)."""
        shape = (len(code_points) + 1, code_points.shape[1])
        word_indices = np.arange(code_points.shape[1])
        hashes = np.zeros(shape, np.uint64)
        best_scores = np.zeros(shape)
        backpointers = np.full(shape, _NULL_ID)
        for end in range(1, len(code_points) + 1):
            hashes[end] = hashes[end - 1] * GOLDEN_RATIO_64 + (code_points[end - 1] + 1)
            max_length = min(end, len(self.powers) - 1)
            starts = slice(end - max_length, end)
            pieces = self._probe(
                hashes[end] - hashes[starts] * self.powers[max_length:0:-1, None]
            )
            if is_valid_pair:
                has_pair = (pieces != _NULL_ID) & (backpointers[starts] != _NULL_ID)
                left_ids = backpointers[starts][has_pair]
                right_ids = pieces[has_pair]
                pieces[has_pair] = np.where(
                    is_valid_pair(left_ids << 32 | right_ids), right_ids, _NULL_ID
                )
            totals = best_scores[starts] + self.scores[pieces]
            choice = totals.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                totals[choice, word_indices],
                pieces[choice, word_indices],
            )
        return backpointers

    def _best_paths(self, backpointers: np.ndarray) -> np.ndarray:
        """Follow the backpointers and store each piece in the row of its last character."""
        path = np.full(backpointers.shape, _NULL_ID)
        word_indices = np.arange(backpointers.shape[1])
        ends = np.full(len(word_indices), len(backpointers) - 1)
        while len(word_indices):
            path[ends, word_indices] = pieces = backpointers[ends, word_indices]
            ends -= self.lengths[pieces]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return path[1:]

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys[:-1], hashes)
        return np.where(self.keys[indices] == hashes, self.keyed_ids[indices], _NULL_ID)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Check whether BPE builds both pieces of each pair with no merge across their boundary."""
        merges = self.merges
        is_valid = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        left = merges.first_step[pairs >> 32]
        right = merges.first_step[pairs & 0xFFFFFFFF]
        while len(pending):
            tail = merges.tails[left]
            head = merges.heads[right]
            merged_hash = (
                self.hashes[tail] * self.powers[self.lengths[head]] + self.hashes[head]
            )
            boundary_score = self.scores[self._probe(merged_hash)]
            left_score = merges.next_scores[left]
            right_score = merges.next_scores[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_done = np.maximum(left_score, right_score) == -np.inf
            is_valid[pending[is_done & ~crosses_boundary]] = True
            is_active = ~is_done & ~crosses_boundary
            advance_left = left_score >= right_score
            pending = pending[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_valid


class _MergeHistories:
    """BPE merge history per piece: the first symbol, last symbol and next merge score by step."""

    def __init__(self, model: PieceModel):
        self.reachable = {}
        self.first_step = np.zeros(model.size, np.int32)
        heads, tails, next_scores = [], [], []
        for piece, piece_id in model.ids.items():
            self.first_step[piece_id] = len(heads)
            for symbols, score in model.merge_steps(piece):
                heads.append(model.ids[symbols[0]])
                tails.append(model.ids[symbols[-1]])
                next_scores.append(score)
                if score == -math.inf and len(symbols) == 1:
                    self.reachable[piece] = piece_id
        self.heads = np.array(heads, np.int32)
        self.tails = np.array(tails, np.int32)
        self.next_scores = np.array(next_scores, np.float32)


class _Decoder:
    def __init__(self, model: PieceModel):
        self.unknown_id, unknown_surface = model.unknown
        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in model.ids.items()
        }
        # For the first piece of a text, strip the leading space added during encoding.
        first_surfaces = {
            piece_id: text.removeprefix(b" " * model.adds_space)
            for piece_id, text in surfaces.items()
        }
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        special_surfaces[self.unknown_id] = unknown_surface.encode()
        self.size = model.size
        tables = (surfaces | special_surfaces, first_surfaces | special_surfaces)
        self.surfaces = pa.array(
            [
                table.get(piece_id, b"")
                for table in tables
                for piece_id in range(self.size)
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NULL_ID).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        nonempty_indices = np.append(
            np.flatnonzero(Ragged.of(self.surfaces).lengths[ids]), len(ids)
        )
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self.size

        data, piece_offsets = Ragged.of(self.surfaces.take(ids))
        encoded = Ragged(data, piece_offsets[offsets]).to_binary().to_pylist()
        texts = [text.decode(errors="replace") for text in encoded]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
