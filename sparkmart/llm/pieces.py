"""SentencePiece BPE encoding by dynamic programming over the last piece of each prefix.

Two pieces are compatible if re-encoding their concatenation yields the same two pieces. A sequence
of pieces is the encoding of its text if and only if all adjacent pairs are compatible (van
Antwerpen and Neubeck, "So many tokens, so little time", 2024). Of the automaton matches ending at
a given position, exactly one is therefore compatible with the last piece of the preceding prefix,
and that match is the last piece of the current prefix. A single pass fills the table in linear
time, even for text with no spaces; the ids are then recovered by backtracking from the end.

The distinct words in a batch share one table and are processed with vectorized operations.
"""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from sparkmart.llm.words import mix64

# Replaces each space in normalized text. No piece contains it after a non-space character.
SPACE_MARKER = "▁"
_WORD_RE = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]*")
# Longer words are too rare to benefit from vectorization.
MAX_VECTORIZED_WORD_LENGTH = 64
MEMO_SLOTS = 2**20
# Pairs of states, piece ids or code points are packed into one integer: `high << _LOW_BITS | low`.
_LOW_BITS = 21


class BoundedIntCache:
    """Memoizes an integer-to-integer function in a fixed-size cache."""

    def __init__(self, func: Callable[[int], int]):
        self.of_one = lru_cache(maxsize=2**16)(func)
        self._slots = np.full((MEMO_SLOTS, 2), -1)

    def of_each(self, keys: np.ndarray) -> np.ndarray:
        slots = mix64(keys.view(np.uint64)).view(np.int64) & len(self._slots) - 1
        cached_keys, results = self._slots.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            results[misses] = list(map(self.of_one, keys[misses].tolist()))
            self._slots[slots[misses]] = np.column_stack(
                [keys[misses], results[misses]]
            )
        return results


class PieceEncoder:
    """Encoder that matches the output of a SentencePiece BPE model with byte fallback.

    The SentencePiece library handles model loading, normalization and decoding, not segmentation.
    """

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        # The last id is an empty sentinel piece for word starts and out-of-vocabulary characters.
        self._none = processor.vocab_size()
        self._pieces = [*processor.id_to_piece(list(range(self._none))), ""]
        self._lengths = np.array([len(piece) or 1 for piece in self._pieces])
        regular_ids = (
            i
            for i in range(self._none)
            if not any(check(i) for check in special_checks)
        )
        vocab = {self._pieces[i]: i for i in regular_ids}
        self._scores = {piece: processor.get_score(i) for piece, i in vocab.items()}
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        # Aho-Corasick automaton: the state is the longest input suffix that is a prefix of a piece.
        self._states = sorted(
            {piece[:end] for piece in vocab for end in range(len(piece) + 1)}
        )
        self._state_numbers = {
            state: state_id for state_id, state in enumerate(self._states)
        }
        vocab[""] = self._none
        self._longest_match = np.array(
            [_find_longest_suffix_id(state, vocab) for state in self._states]
        )
        self._shorter_match = np.array(
            [_find_longest_suffix_id(piece[1:], vocab) for piece in self._pieces]
        )
        self._next_state, self._clashes = BoundedIntCache(
            self._follow
        ), BoundedIntCache(self._is_incompatible)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        words, text_offsets = _split_words(
            [self.library.normalize(text).encode() for text in texts]
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = ids_by_word.values.to_numpy()
        bounds = ids_by_word.offsets.to_numpy()[text_offsets]
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def check_model(self) -> None:
        """Raise ValueError unless the model uses plain within-word BPE merges and byte fallback."""
        sample = " ".join(a + b for a, b in pairwise(list(self._scores)[::64]))
        if not (
            all(map(self.library.is_byte, self._byte_ids.tolist()))
            and all(map(_WORD_RE.fullmatch, self._scores))
            and set("".join(self._scores)) <= self._scores.keys()
            and self.encode([sample])[0].tolist() == self.library.encode(sample)
        ):
            raise ValueError("The model must be of the BPE type, with byte fallback")

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        # Reserve one table entry before each word for its empty prefix.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        code_points = np.frombuffer(f" {joined}".encode("utf-32-le"), "<i4")
        lengths = pc.utf8_length(words).to_numpy()
        ends = np.cumsum(lengths + 1)
        starts = ends - lengths
        is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
        last_pieces = np.full(len(code_points), self._none)
        self._fill_in_step(
            last_pieces, code_points, starts[~is_long], lengths[~is_long]
        )
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            last_pieces[start - 1 : end] = self._last_pieces(
                code_points[start:end].tolist()
            )

        is_piece_end = np.zeros(len(last_pieces), bool)
        positions = ends - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
            positions, starts = (
                positions[is_active := positions >= starts],
                starts[is_active],
            )
        piece_ends = np.flatnonzero(is_piece_end)
        ids, counts = self._with_byte_fallback(
            last_pieces[piece_ends], code_points[piece_ends]
        )
        offsets = np.cumsum(counts)[np.searchsorted(piece_ends, ends - 1)]
        return pa.ListArray.from_arrays(np.append(0, offsets), ids.astype(np.int32))

    def _fill_in_step(
        self,
        last_pieces: np.ndarray,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Fill the table in place like `_last_pieces`, vectorized across words at each position."""
        starts = starts[np.argsort(-lengths.astype(np.int16), kind="stable")]
        states = np.zeros(len(starts), np.int64)
        for offset, n_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))
        ):
            positions = starts[:n_active] + offset
            states = self._next_state.of_each(
                states[:n_active] << _LOW_BITS | code_points[positions]
            )
            pieces = self._longest_match[states]
            while len(positions):
                last_pieces[positions] = pieces
                prev_pieces = last_pieces[positions - self._lengths[pieces]]
                incompatible = np.flatnonzero(
                    self._clashes.of_each(prev_pieces << _LOW_BITS | pieces)
                )
                positions = positions[incompatible]
                pieces = self._shorter_match[pieces[incompatible]]

    def _last_pieces(self, word: list[int]) -> list[int]:
        """Return the last piece id for each prefix of a word, starting with the empty prefix."""
        last_pieces, state = [self._none], 0
        for code_point in word:
            state = self._next_state.of_one(state << _LOW_BITS | code_point)
            piece = self._longest_match.item(state)
            while self._clashes.of_one(
                last_pieces[-self._lengths.item(piece)] << _LOW_BITS | piece
            ):
                piece = self._shorter_match.item(piece)
            last_pieces.append(piece)
        return last_pieces

    def _with_byte_fallback(
        self, pieces: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters to UTF-8 byte ids; return all ids and the count per piece."""
        is_unknown = pieces == self._none
        counts = np.ones(len(pieces), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, counts)
        ids[ids == self._none] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, counts

    def _follow(self, transition_key: int) -> int:
        state, code_point = divmod(transition_key, 1 << _LOW_BITS)
        return _find_longest_suffix_id(
            self._states[state] + chr(code_point), self._state_numbers
        )

    def _is_incompatible(self, packed_pair: int) -> bool:
        """Check if re-encoding changes a pair. Merges go by highest score, leftmost on ties."""
        left, right = (
            self._pieces[piece] for piece in divmod(packed_pair, 1 << _LOW_BITS)
        )
        symbols = list(left + right)
        while scores := [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]:
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols != [piece for piece in (left, right) if piece]


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """Return the per-process encoder, so its caches are reused across tasks."""
    return PieceEncoder(model)


def _find_longest_suffix_id(text: str, ids: dict[str, int]) -> int:
    """Return the id of the longest suffix of `text` in `ids`, which must include the empty string."""
    while text not in ids:
        text = text[1:]
    return ids[text]


def _split_words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """Split normalized texts into a flat word array and the word offsets delimiting each text."""
    joined = b"".join(texts)
    marker = SPACE_MARKER.encode()
    data = np.frombuffer(joined, np.uint8)
    text_bounds = np.cumsum([0, *map(len, texts)])
    spaces = np.flatnonzero(data == marker[0])
    spaces = spaces[(data[spaces + 1] == marker[1]) & (data[spaces + 2] == marker[2])]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = is_boundary[
        spaces[np.diff(spaces, prepend=0) != len(marker)]
    ] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return words, np.searchsorted(offsets, text_bounds)
