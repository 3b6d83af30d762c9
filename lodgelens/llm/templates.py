"""Tokenise texts into templates, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm import arrays

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Spelled-out numbers, units of measure, gendered pronouns (which vary with a name), and common
# words that are never treated as names, even at the start of a sentence.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
_UNITS = (
    """$ € £ ¥ % ° percent cent cents dollar dollars euro euros pound pounds mm cm m km
    meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard
    yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces ton tons ml l liter
    liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years degree degrees""".split()
)
_PRONOUNS = "he she him her his hers himself herself".split()
_COMMON_WORDS = (
    """a after all an and are as at before but by can compute did do does each every
    find for from given how i if in is it let of on or so suppose that the then there these they
    this to was we what when where which while who why will with you""".split()
)

# Applied in order: strip separators within numbers, split numbers from units, pad unit symbols, and
# replace non-ASCII punctuation with spaces. ASCII punctuation is handled by a byte lookup table.
_NORMALIZATION_RULES = (
    (r"(\d)[.,](\d)", r"\1\2"),
    (r"(\d)(\pL)", r"\1 \2"),
    (r"[$€£¥%°]+", r" \0 "),
    (r"[^\x00-\x7F\pL\pM\pN€£¥°]", " "),
)
_PUNCTUATION_TO_SPACE = np.uint8(
    [b if b > 127 or chr(b).isalnum() or b in b"$%" else 32 for b in range(256)]
)


class CanonicalTokens(NamedTuple):
    """The tokens of a batch of texts, stored as a ragged array with offsets in ``bounds``.

    ``values`` holds hashes of the lowercased tokens. ``positions`` holds each token's starting word
    offset within the batch, followed by a final end offset.
    """

    values: np.ndarray
    kinds: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the keys used to compare windows: a literal's hash or a placeholder's kind."""
        return np.where(
            self.kinds == LITERAL, self.values, self.kinds * np.uint64(arrays.MIX_1)
        )


def canonicalise(texts: pa.Array) -> tuple[CanonicalTokens, CanonicalTokens]:
    """Return the verbatim tokens and the template tokens, both ignoring case and punctuation.

    A name is any capitalised word that is not a common word. Adjacent placeholders of the same kind
    are merged, so "Mary Ann" matches "Bob" and "twenty five" matches "7".
    """
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, bounds = arrays.to_ragged_bytes(texts)
    words = arrays.WordBatch.split(
        arrays.to_binary_array(_PUNCTUATION_TO_SPACE[data], bounds).view(pa.string())
    )
    ids, vocabulary = words.numbered()
    lowercased = pc.utf8_lower(vocabulary)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(lowercased, pa.array(word_list)).to_numpy(zero_copy_only=False)

    kind_masks = {
        NUMBER: arrays.regex_match_mask(vocabulary, r"^\pN") | is_in(_NUMBER_WORDS),
        UNIT: is_in(_UNITS),
        PRONOUN: is_in(_PRONOUNS),
        NAME: arrays.regex_match_mask(vocabulary, r"^\p{Lu}\p{Ll}")
        & ~is_in(_COMMON_WORDS),
    }
    kinds = np.select(list(kind_masks.values()), list(kind_masks), LITERAL).astype(
        np.uint8
    )[ids]
    # German sharp s uppercases to "SS", so fold it to "ss" for case-insensitive matching.
    values = arrays.hash_strings(pc.replace_substring(lowercased, "ß", "ss"))[ids]
    verbatim = CanonicalTokens(
        values, np.zeros_like(kinds), np.arange(len(ids) + 1), words.bounds
    )

    is_start = np.append((kinds == LITERAL) | arrays.run_start_mask(kinds), True)
    is_start[words.bounds] = True
    starts = np.flatnonzero(is_start)
    merged = np.add.reduceat(values, starts[:-1])
    return verbatim, CanonicalTokens(
        merged, kinds[starts[:-1]], starts, starts.searchsorted(words.bounds)
    )
