"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import codecs
import re
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from lodgelens.llm import arrays

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_PIECES_PER_CALL = 256

# Byte-level models map visible bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the boundary before a word, so texts are split there and
    each distinct piece is encoded once, which saves most of the tokenization time. The cache holds
    up to about ``max_pieces`` entries. Other tokenizer types encode whole texts without caching.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 750_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_pieces = max_pieces
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if self._token_bytes is None:
            return self._run(texts.to_pylist(), is_pretokenized=False)
        data, text_offsets = arrays.to_ragged_bytes(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        pieces = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)[pieces.indices.to_numpy()]
        sizes = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        ids = self._ids[arrays.concat_ranges(self._bounds[cache_indices], sizes)]
        return (
            ids,
            arrays.sizes_to_offsets(sizes)[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, and return the cache index of each distinct piece."""
        if len(self._pieces) > self._max_pieces:
            self._forget()
        input_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = arrays.regex_match_mask(
            pieces.take(misses).view(pa.string()), _LATIN_WORD_PATTERN
        )
        for indices, encode in (
            (misses[is_word], self._merge),
            (misses[~is_word], self._split),
        ):
            cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
            new_pieces = pieces.take(indices)
            self._remember(
                new_pieces, encode(new_pieces.to_numpy(zero_copy_only=False).tolist())
            )
        return cache_indices

    def _merge(self, words: list[bytes]) -> np.ndarray:
        """Map plain words to the byte alphabet and apply BPE; they need no pre-tokenization."""
        byte_level_text, _ = codecs.charmap_decode(
            b"\0".join(words), "strict", _BYTE_ALPHABET
        )
        tokens = map(
            self._tokenizer.model.tokenize, byte_level_text.split(_BYTE_ALPHABET[0])
        )
        return np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32
        )

    def _split(self, pieces: list[bytes]) -> np.ndarray:
        strings = list(map(bytes.decode, pieces))
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        batches = [strings[start : start + _PIECES_PER_CALL] for start in starts]
        return self._run(batches, is_pretokenized=True)[0]

    def _remember(self, pieces: pa.Array, ids: np.ndarray) -> None:
        byte_ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_ends, "right"
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + token_ends])
        self._ids = np.concatenate([self._ids, ids])
        self._pieces = pa.concat_arrays([self._pieces, pieces])

    def _run(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        options = {"is_pretokenized": is_pretokenized, "add_special_tokens": False}
        id_lists = [
            self._tokenizer.encode_batch_fast([item], **options)[0].ids
            for item in inputs
        ]
        offsets = arrays.sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]),
            offsets,
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if texts cannot safely be split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            re.search("[^!-~]|[.,]|^[A-Za-z]+$", token.content)
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text, line and word boundaries where it is safe to split."""
    positions = np.flatnonzero(data[1:-1] < ord("0")) + 1
    prev_byte = data[positions - 1]
    separator = data[positions]
    next_byte = data[positions + 1]
    is_next_visible = (next_byte > 0x20) & ~np.isin(
        next_byte, _UNICODE_SPACE_LEAD_BYTES
    )
    starts_word = (separator == 0x20) & is_next_visible
    follows_word = (
        (prev_byte > 0x20)
        & (prev_byte < 0x7F)
        & ((separator == 0x20) | (separator == 0x0A))
    )
    is_trailing_punct = (
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((separator == 0x2C) | (separator == 0x2E))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions[starts_word | follows_word | is_trailing_punct]] = is_split[
        text_offsets
    ] = True
    is_split[positions[follows_word & (separator == 0x0A) & is_next_visible] + 1] = True
    return np.flatnonzero(is_split)
