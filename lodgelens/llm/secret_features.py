"""Tokenization and feature extraction for the secret tagger."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lodgelens.llm import arrays

SLOT_SIZE, N_SLOTS = 2**15, 14

_LOWER, _UPPER, _DIGIT, _WIDE, _NOT_HEX, _SIGN = (1 << bit for bit in range(6))
_LENGTH_CLASSES = np.searchsorted([1, 3, 5, 8, 12, 17, 27], np.arange(256))
_TRANSITION_CLASSES = np.searchsorted([0, 1, 2, 4, 7, 12, 20], np.arange(256))
# Symbols that can occur inside a key, and so do not end a compound token.
_JOINER_MASK = np.isin(np.arange(256), list(b"+/_-"))


def _classify_byte(character: str) -> int:
    if character > "\x7f":
        return _WIDE
    if not character.isalnum():
        return _SIGN * (character > " ")
    char_class = (
        _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
    )
    return char_class | _NOT_HEX * (character.lower() > "f")


_BYTE_CLASSES = np.uint8([_classify_byte(chr(byte)) for byte in range(256)])


class TokenBatch:
    """A batch of texts tokenized into alphanumeric runs and single symbols.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts. Each line is a separate
    sequence, and ``starts_line`` marks its first token.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self.data, self.text_bounds = arrays.to_ragged_bytes(texts)
        self._classes = _BYTE_CLASSES[self.data]
        in_word = (self._classes > 0) & (self._classes < _SIGN)
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.text_bounds] = False
        self._continues = continues[:-1]
        self.starts = np.flatnonzero((self._classes > 0) & ~continues[:-1])
        self.ends = np.flatnonzero((self._classes > 0) & ~continues[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        starts_line = np.zeros(len(self.starts) + 1, bool)
        starts_line[
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        ] = True
        starts_line[self.bounds] = True
        self.starts_line = starts_line[:-1]

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of per-token feature indices for each slot."""
        for slot, codes in zip(range(N_SLOTS), self._codes(), strict=True):
            yield codes + np.int32(slot * SLOT_SIZE)

    def _codes(self) -> Iterator[np.ndarray]:
        first_byte = self.data[self.starts]
        is_symbol = self._classes[self.starts] == _SIGN
        is_adjacent = (self.starts == np.roll(self.ends, 1)) & ~self.starts_line
        alnum_classes = self._classes & (_LOWER | _UPPER | _DIGIT)
        prev_classes = np.roll(alnum_classes, 1)
        is_transition = (
            self._continues
            & (alnum_classes != prev_classes)
            & (alnum_classes > 0)
            & (prev_classes > 0)
        )
        classes = np.bitwise_or.reduceat(self._classes, self.starts)
        transitions = np.add.reduceat(is_transition, self.starts, dtype=np.int32)
        lengths = self.ends - self.starts

        # Shape features of the token and its neighbours. Each symbol has its own shape.
        symbol_shapes = _SIGN << 6 | first_byte.astype(int)
        shapes = np.where(
            is_symbol,
            symbol_shapes,
            _token_shape_features(classes, lengths, transitions),
        )
        shapes = (shapes << 1 | is_adjacent).astype(np.int32)
        for offset in (-3, -2, -1, 0, 1, 2):
            yield _shift_within_text(shapes, self.bounds, offset)

        # Shape of the enclosing compound token, and whether this token starts it.
        in_compound = ~is_symbol | _JOINER_MASK[first_byte]
        is_first = ~(is_adjacent & in_compound & np.roll(in_compound, 1))
        compound_starts = np.flatnonzero(is_first)
        totals = (
            np.add.reduceat(values, compound_starts)
            for values in (lengths, transitions)
        )
        compound_shapes = _token_shape_features(
            np.bitwise_or.reduceat(classes, compound_starts), *totals
        )[np.cumsum(is_first) - 1]
        yield compound_shapes << 2 | is_symbol << 1 | is_first
        yield _shift_within_text(compound_shapes, self.bounds, 1) << 1 | np.roll(
            is_adjacent, -1
        )

        # Hashed features of the token and its nearest context words, skipping symbols.
        lowercased = (self.data | 0x20 * (self._classes & _UPPER > 0).view(np.uint8))[
            self._classes > 0
        ]
        hashes = arrays.hash_strings(
            arrays.to_binary_array(lowercased, arrays.sizes_to_offsets(lengths))
        )
        token_codes = (hashes % np.uint64(SLOT_SIZE)).astype(np.int32)
        yield token_codes
        word_offsets = arrays.sizes_to_offsets(~is_symbol)
        word_codes = np.append(token_codes[~is_symbol], np.int32(0))
        text_indices = arrays.parent_indices(self.bounds)
        word_bounds = word_offsets[self.bounds]
        start = word_bounds[text_indices]
        end = word_bounds[text_indices + 1]
        for word_indices in (
            *(word_offsets[:-1] - lag for lag in (1, 2, 3)),
            word_offsets[1:],
        ):
            yield word_codes[
                np.where(
                    (word_indices >= start) & (word_indices < end), word_indices, -1
                )
            ]

        # Feature cross of the file type and the compound token's character classes.
        yield self._file_kinds()[text_indices] << 6 | compound_shapes >> 6

    def _file_kinds(self) -> np.ndarray:
        """Return per-text bit flags for dense assignments, short lines and a private key marker."""

        def count_char(char: str) -> np.ndarray:
            return np.diff(
                np.flatnonzero(self.data == ord(char)).searchsorted(self.text_bounds)
            )

        sizes = np.diff(self.text_bounds)
        is_config = 100 * (count_char("=") + count_char(":")) > sizes
        has_short_lines = 60 * count_char("\n") > sizes
        return (
            is_config << 2
            | has_short_lines << 1
            | arrays.regex_match_mask(self._texts, "PRIVATE KEY")
        )


def _token_shape_features(
    classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Pack the character classes, length bucket and transition-count bucket into a shape code.

    Frequent transitions between character classes are typical of random keys.
    """
    length_buckets = _LENGTH_CLASSES.take(lengths, mode="clip")
    return (
        classes.astype(int) << 6
        | length_buckets << 3
        | _TRANSITION_CLASSES.take(transitions, mode="clip")
    )


def _shift_within_text(
    values: np.ndarray, bounds: np.ndarray, offset: int
) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, zero-padded at text boundaries."""
    shifted = np.roll(values, -offset)
    sizes = np.minimum(np.diff(bounds), abs(offset))
    shifted[
        arrays.concat_ranges(bounds[1:] - sizes if offset > 0 else bounds[:-1], sizes)
    ] = 0
    return shifted
