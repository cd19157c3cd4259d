"""Load a SentencePiece model file into lookup tables for the encoder and the token counter."""

import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from veleta.llm.arrays import Ragged, to_code_points

# The character that represents a space inside pieces.
SPACE_MARK = "▁"
# Symbols below this value represent characters that never merge with a neighbor. The symbol is the
# character's token count: one, or one per UTF-8 byte. Symbol 0 therefore represents no character.
FIRST_MERGEABLE_SYMBOL = 5

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX = 3, 3, 24, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6


class PieceModel:
    """A unigram or BPE model with byte fallback.

    The model is serialized with each task, so executors do not need access to the file.
    """

    def __init__(self, path: str):
        self._serialized = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=self._serialized)
        fields = list(_fields(self._serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == section)
                )
            )
            for section in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ]
        types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)

        self.is_bpe = model_type == _BPE
        self.adds_space = bool(normalizer_spec.get(_DUMMY_PREFIX, True))
        self.size = len(types)
        self.ids = {
            processor.id_to_piece(i): i for i in range(self.size) if types[i] == _NORMAL
        }
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.alphabet = sorted(
            {char for piece in self.ids if len(piece) > 1 for char in piece}
        )
        self.unknown = (processor.unk_id(), processor.decode([processor.unk_id()]))

        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} is not a unigram or BPE model with spaces before its words"
            )
        if _BYTE not in types or _USER_DEFINED in types or _UNUSED in types:
            raise ValueError(
                f"{path} lacks byte fallback or has user-defined or unused pieces"
            )
        if not all(char in self.ids for char in self.alphabet):
            raise ValueError(
                f"{path} has pieces with characters that are not pieces themselves"
            )

    def merge_steps(self, text: str) -> Iterator[tuple[tuple[str, ...], float]]:
        """Yield the pieces and the score of the next merge at each BPE step on a short text.

        The highest-scoring merge is applied first, leftmost on ties. The final score is -inf.
        """
        pieces, get_score = list(text), self.scores.get
        while True:
            scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(pieces, pieces[1:])
            ]
            best_score = max(scores, default=-math.inf)
            yield tuple(pieces), best_score
            if best_score == -math.inf:
                return
            merge_index = scores.index(best_score)
            pieces[merge_index] += pieces.pop(merge_index + 1)

    def normalized(self, texts: pa.Array) -> Ragged:
        """Apply the model's normalization rules and return the code points to segment."""
        return to_code_points(
            pa.array(map(self._library.normalize, texts.to_pylist()), pa.string())
        )

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to symbols.

        A mergeable character maps to `FIRST_MERGEABLE_SYMBOL` plus its index in `alphabet`. Any
        other character maps to its token count.
        """
        return self._symbol_of[code_points]

    def word_starts(self, symbols: Ragged) -> np.ndarray:
        """Return word start offsets, splitting at character pairs that occur in no piece."""
        is_start = np.ones(len(symbols.values) + 1, bool)
        pair_indices = (
            symbols.values[:-1] * np.int32(len(self._apart)) + symbols.values[1:]
        )
        is_start[1:-1] = self._apart.ravel()[pair_indices]
        is_start[symbols.edges] = True
        return np.flatnonzero(is_start[:-1])

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        # The repeat counts are the numbers of code points encoded in 1, 2, 3 and 4 UTF-8 bytes.
        table = np.repeat(
            np.arange(1, 5, dtype=np.uint16), [0x80, 0x780, 0xF800, 0x100000]
        )
        table[[ord(piece) for piece in self.ids if len(piece) == 1]] = 1
        table[[ord(char) for char in self.alphabet]] = (
            FIRST_MERGEABLE_SYMBOL + np.arange(len(self.alphabet))
        )
        return table

    @cached_property
    def _apart(self) -> np.ndarray:
        pieces = to_code_points(pa.array(list(self.ids)))
        symbols = self.symbols(pieces.values)
        inner_indices = np.setdiff1d(
            np.arange(len(symbols)), pieces.edges, assume_unique=True
        )
        is_boundary = np.ones([FIRST_MERGEABLE_SYMBOL + len(self.alphabet)] * 2, bool)
        is_boundary[symbols[inner_indices - 1], symbols[inner_indices]] = False
        return is_boundary


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    The message is parsed directly because `sentencepiece` does not expose a model's settings.
    """
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += length
            yield field_number, message[offset - length : offset]
