"""Count byte-level BPE tokens with a cascade of two deterministic transducers.

The *pre-tokenizer* is the tokenizer's split pattern, compiled into eleven states. It processes all chunks of a text at
once: each chunk is reduced to a map from entry state to exit state, and a parallel prefix scan composes the maps
(Mytkowicz, Musuvathi and Schulte, 2014). The *merge transducer* reads the bytes of the resulting pieces, and each of
its transitions emits the number of tokens that the byte finalises.
"""

import math
from collections.abc import Sequence
from enum import IntEnum
from itertools import accumulate, pairwise

import numpy as np

Sign = IntEnum(
    "Sign",
    "LETTER S_T_M_D R_V E L NUMBER OTHER APOSTROPHE SPACE OTHER_SPACE END",
    start=0,
)
State = IntEnum(
    "State",
    "START WORD NUMBER SYMBOLS APOSTROPHE APOSTROPHE_R_V APOSTROPHE_L SPACE OTHER_SPACE SPACES OTHER_SPACES",
    start=0,
)

_LETTER_CLASSES = (Sign.LETTER, Sign.S_T_M_D, Sign.R_V, Sign.E, Sign.L)
_RUN_STATE_BY_CLASS = dict.fromkeys(_LETTER_CLASSES, State.WORD) | {
    Sign.NUMBER: State.NUMBER,
    Sign.OTHER: State.SYMBOLS,
    Sign.APOSTROPHE: State.SYMBOLS,
}
_START_STATE_BY_CLASS = _RUN_STATE_BY_CLASS | {
    Sign.APOSTROPHE: State.APOSTROPHE,
    Sign.SPACE: State.SPACE,
    Sign.OTHER_SPACE: State.OTHER_SPACE,
    Sign.END: State.START,
}
_CUT_HERE, _CUT_ONE_BACK = 1, 2
_CHUNK_SIZE = 64
_MAX_TRANSITIONS = 400_000


def _transition(state: State, char_class: Sign) -> tuple[State, int]:
    """Return the pre-tokenizer's next state and cut flags for a character class.

    A piece is one of 's 't 'm 'd 're 've 'll, a run of letters, numbers or symbols with at most one leading space, or
    whitespace. The last character of a whitespace run is split off to start the next piece.
    """
    match state, char_class:
        case (
            (State.APOSTROPHE, Sign.S_T_M_D)
            | (State.APOSTROPHE_R_V, Sign.E)
            | (State.APOSTROPHE_L, Sign.L)
        ):
            return State.START, 0
        case State.APOSTROPHE, Sign.R_V | Sign.L:
            return (
                State.APOSTROPHE_L if char_class is Sign.L else State.APOSTROPHE_R_V
            ), 0
        case State.APOSTROPHE, Sign.OTHER | Sign.APOSTROPHE:
            return State.SYMBOLS, 0
        case State.APOSTROPHE_R_V | State.APOSTROPHE_L, _:
            return _transition_with_previous_cut(State.WORD, char_class)
        case (
            State.SPACE | State.OTHER_SPACE | State.SPACES | State.OTHER_SPACES,
            Sign.SPACE | Sign.OTHER_SPACE,
        ):
            return (State.SPACES if char_class is Sign.SPACE else State.OTHER_SPACES), 0
        case State.SPACES | State.OTHER_SPACES, _ if char_class is not Sign.END:
            return _transition_with_previous_cut(
                State.SPACE if state is State.SPACES else State.OTHER_SPACE, char_class
            )
        case _ if char_class in _RUN_STATE_BY_CLASS and state in (
            _RUN_STATE_BY_CLASS[char_class],
            State.SPACE,
        ):
            return _RUN_STATE_BY_CLASS[char_class], 0
    return _START_STATE_BY_CLASS[char_class], _CUT_HERE


def _transition_with_previous_cut(state: State, char_class: Sign) -> tuple[State, int]:
    next_state, cuts = _transition(state, char_class)
    return next_state, cuts | _CUT_ONE_BACK


_NEXT, _CUTS = np.array(
    [_transition(state, char_class) for char_class in Sign for state in State], np.uint8
).T.copy()


def find_piece_starts(char_classes: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece, omitting any that depends on characters beyond the end of the input."""
    padded = np.pad(
        char_classes * np.uint8(len(State)), (0, -len(char_classes) % _CHUNK_SIZE)
    )
    steps = np.ascontiguousarray(padded.reshape(-1, _CHUNK_SIZE).T)
    exit_states = np.arange(len(State), dtype=np.uint8)[:, None]
    for step in steps:
        exit_states = _NEXT.take(exit_states + step)

    states = np.append(
        np.uint8(State.START), compose_prefixes(exit_states.T)[:-1, State.START]
    )
    cuts = np.empty_like(steps)
    for step, step_cuts in zip(steps, cuts, strict=True):
        _CUTS.take(states + step, out=step_cuts)
        states = _NEXT.take(states + step)
    cuts = np.append(cuts.T.ravel()[: len(char_classes)], np.uint8(0))
    return np.flatnonzero(cuts[:-1] & _CUT_HERE | cuts[1:] & _CUT_ONE_BACK)


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Run an inclusive prefix scan: output row ``i`` composes state maps 0 to ``i`` (Hillis and Steele, 1986)."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


class BpeMergeTransducer:
    """Transducer that counts the BPE tokens in a piece.

    A state holds the bytes read since the last token boundary that no later byte can change. There are too many states
    to precompute, so transitions are compiled lazily and the cache is cleared when it exceeds its size limit.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._token_prefixes = {
            (left + right)[:end]
            for left, right in merges
            for end in range(len(left + right))
        }
        self._token_prefixes.add(b"")
        self._transitions: dict[bytes, tuple[bytes, int]] = {}
        self._boundaries: dict[bytes, int] = {b"": 1}

    def count(self, piece: bytes) -> int:
        transitions = self._transitions
        state = b""
        total = 0
        for i in range(len(piece)):
            buffer = state + piece[i : i + 1]
            state, emitted = transitions.get(buffer) or self._compile(buffer)
            total += emitted
        return total + self._boundaries_of(state).bit_count() - 1

    def _compile(self, buffer: bytes) -> tuple[bytes, int]:
        """Compute and cache the next state and the number of finalised tokens for ``buffer``.

        For any continuation, the last boundary within ``buffer`` is a position where an incomplete token may start, and
        the bytes before it are tokenized as they would be in isolation. A boundary common to all such cases is final.
        """
        if len(self._transitions) + len(self._boundaries) > 2 * _MAX_TRANSITIONS:
            self._transitions.clear()
            self._boundaries.clear()
        final_mask = -1
        for start in range(len(buffer) + 1):
            if (
                buffer[start:] in self._token_prefixes
                and (final_mask := final_mask & self._boundaries_of(buffer[:start]))
                == 1
            ):
                break
        self._transitions[buffer] = (
            buffer[final_mask.bit_length() - 1 :],
            final_mask.bit_count() - 1,
        )
        return self._transitions[buffer]

    def _boundaries_of(self, text: bytes) -> int:
        """Return the token boundaries of ``text`` as a bitmask, including its start and end."""
        if text not in self._boundaries:
            tokens = [text[i : i + 1] for i in range(len(text))]
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]
            while (min_rank := min(ranks, default=math.inf)) < math.inf:
                i = ranks.index(min_rank)
                tokens[i] += tokens.pop(i + 1)
                del ranks[i]
                for left in range(max(i - 1, 0), min(i + 1, len(ranks))):
                    ranks[left] = self._ranks.get(
                        (tokens[left], tokens[left + 1]), math.inf
                    )
            self._boundaries[text] = sum(
                1 << end for end in accumulate(map(len, tokens), initial=0)
            )
        return self._boundaries[text]
