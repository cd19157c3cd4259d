"""Exact token counts from a BPE model compiled into a deterministic transducer.

A state is the pending text since the last finalized token boundary, one that further input cannot
change. Each transition stores the number of tokens it finalizes, so counting never materializes
tokens. States are compiled on first use in each task, as in a lazy DFA for a regular expression.

Texts are split into fixed-length chunks that run through the transducer in lockstep. A chunk's
entry state is not known up front, but it is always a suffix of the preceding text. Each chunk maps
every possible entry state length to an exit state length and a token count, and a parallel prefix
scan composes these maps. A long text therefore takes no more sequential steps than a short one.
"""

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from veleta.llm import arrays
from veleta.llm.arrays import FixedSizeCache, Ragged
from veleta.llm.frames import apply_text_kernel
from veleta.llm.piece_model import FIRST_MERGEABLE_SYMBOL, PieceModel

CHUNK_CHARS = 256
# To bound memory use, a task resets its transducer once it exceeds this many transitions.
MAX_TRANSITIONS = 600_000

_START_STATE = 0
_END_OF_TEXT = 0


def count_tokens(
    text: Column | str, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> Column:
    """Return the SentencePiece token count of each full text, or 0 if it is null or empty."""
    if not model.is_bpe:
        raise ValueError("Only a BPE model compiles to a transducer")

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = None
        for texts in batches:
            if not transducer or len(transducer.transitions) > MAX_TRANSITIONS:
                transducer = _Transducer(model)
            yield pa.array(_count_batch_tokens(transducer, model, texts, chunk_chars))

    return apply_text_kernel(text, kernel, "long")


class _Transducer:
    def __init__(self, model: PieceModel):
        self.transitions: dict[int, int] = {}
        self._alphabet = model.alphabet
        self._piece_prefixes = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._pending = [""]
        self._state_of = {"": _START_STATE}
        self._pieces = lru_cache(1 << 16)(
            lambda text: [*model.merge_steps(text)][-1][0]
        )
        self._table = FixedSizeCache(self._look_up, np.int64)

    def step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by one symbol and return the next states and emitted token counts."""
        packed = self._table(states << 16 | symbols)
        return packed >> 32, packed & 0xFFFFFFFF

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run slices of `symbols` from the start state and return exit states and token counts."""
        longest_first = np.argsort(starts - ends)
        sorted_starts = starts[longest_first]
        lengths = (ends - starts)[longest_first]
        states = np.full(len(sorted_starts), _START_STATE)
        counts = np.zeros(len(sorted_starts), np.int64)
        for offset, active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            states[:active], emitted = self.step(
                states[:active], symbols[sorted_starts[:active] + offset]
            )
            counts[:active] += emitted
        original_order = np.argsort(longest_first)
        return states[original_order], counts[original_order]

    def widths(self, states: np.ndarray) -> np.ndarray:
        """Return the number of pending characters in each state."""
        return np.array(
            [len(self._pending[state]) for state in states.tolist()], np.int64
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        key_list = keys.tolist()
        transitions = self.transitions
        for key in key_list:
            if key not in transitions:
                state, emitted = self._compile(self._pending[key >> 16], key & 0xFFFF)
                transitions[key] = state << 32 | emitted
        return np.fromiter(map(transitions.get, key_list), np.int64)

    def _compile(self, pending: str, symbol: int) -> tuple[int, int]:
        if symbol < FIRST_MERGEABLE_SYMBOL:
            return _START_STATE, len(self._pieces(pending)) + symbol
        text = pending + self._alphabet[symbol - FIRST_MERGEABLE_SYMBOL]
        # For any continuation, the token covering the last character starts at a suffix that is a
        # prefix of some piece, and the text before that boundary is merged independently. Leading
        # tokens common to all candidate boundaries are therefore final.
        starts = [pos for pos in range(len(text)) if text[pos:] in self._piece_prefixes]
        finalized_tokens = commonprefix([self._pieces(text[:pos]) for pos in starts])
        next_pending = text[sum(map(len, finalized_tokens)) :]
        if next_pending not in self._state_of:
            self._state_of[next_pending] = len(self._pending)
            self._pending.append(next_pending)
        return self._state_of[next_pending], len(finalized_tokens)


def _count_batch_tokens(
    transducer: _Transducer, model: PieceModel, texts: pa.Array, chunk_chars: int
) -> np.ndarray:
    code_points, offsets = model.normalized(texts)
    terminated_symbols = np.insert(
        model.symbols(code_points), offsets[1:], _END_OF_TEXT
    )
    symbols = Ragged(terminated_symbols, offsets + np.arange(len(offsets)))
    chunk_counts = -(-symbols.lengths // chunk_chars)
    starts = (
        np.repeat(symbols.edges[:-1], chunk_counts)
        + arrays.places(chunk_counts) * chunk_chars
    )
    word_starts = np.append(model.word_starts(symbols), len(terminated_symbols))

    max_width = 16
    while True:
        exits, counts = _build_state_maps(
            transducer, terminated_symbols, starts, word_starts, max_width
        )
        if exits.max() <= max_width:
            break
        max_width = 2 * exits.max()
    tokens_per_chunk = counts[np.arange(len(starts)), _scan_entry_states(exits)]
    return np.add.reduceat(
        tokens_per_chunk, arrays.lengths_to_offsets(chunk_counts)[:-1]
    )


def _build_state_maps(
    transducer: _Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    word_starts: np.ndarray,
    max_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit state width and token count per chunk and entry width up to `max_width`.

    A state never spans a word boundary. This limits the possible entry states and makes all runs
    through a chunk converge at its first word start, so the rest of the chunk is read only once.
    """
    ends = np.append(starts[1:], len(symbols))
    next_word = np.searchsorted(word_starts, starts)
    sync_points = np.minimum(word_starts[next_word], ends)
    entry_counts = (
        np.minimum(starts - word_starts[np.maximum(next_word - 1, 0)], max_width) + 1
    )
    chunk = arrays.lengths_to_row_indices(entry_counts)
    width = arrays.places(entry_counts)

    states, emitted = transducer.run(symbols, starts[chunk] - width, sync_points[chunk])
    tail_states, tail_emitted = transducer.run(symbols, sync_points, ends)
    converges = (sync_points < ends)[chunk]
    emitted[converges] += (
        transducer.step(states[converges], _END_OF_TEXT)[1]
        + tail_emitted[chunk[converges]]
    )
    exit_widths = transducer.widths(tail_states)[chunk]
    exit_widths[~converges] = transducer.widths(states[~converges])

    exits, counts = np.zeros((2, len(starts), max_width + 1), np.int64)
    exits[chunk, width], counts[chunk, width] = exit_widths, emitted
    return exits, counts


def _scan_entry_states(state_maps: np.ndarray) -> np.ndarray:
    """Compute each map's entry state with a work-efficient prefix scan (Blelloch, 1990)."""
    entry_states = np.full(len(state_maps), _START_STATE)
    if len(state_maps) > 1:
        left_maps = state_maps[0:-1:2]
        right_maps = state_maps[1::2]
        composed = np.take_along_axis(right_maps, left_maps, axis=1)
        entry_states[0::2] = _scan_entry_states(
            np.concatenate([composed, state_maps[2 * len(composed) :]])
        )
        entry_states[1::2] = left_maps[np.arange(len(left_maps)), entry_states[0:-1:2]]
    return entry_states
