"""License notice detection using an exact set-similarity join in pure Spark SQL.

Texts are split into overlapping blocks of words. A block matches a template if it contains a given
fraction of the template's distinct words, so rewrapped and lightly edited notices also match.

Tokens are sorted by ascending corpus frequency. A candidate pair is verified only if it passes
three filters, none of which produces false negatives (Xiao et al. 2008):

- prefix filter: the prefixes of the two sorted token sets share a token;
- length filter: the block has enough template tokens to reach the minimum overlap;
- positional filter: enough tokens follow the shared token on both sides to reach that overlap.

Only the template prefix index is broadcast, and the texts are never shuffled.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from lodgelens.llm.corpus import document_key, checkpoint, text_hash, select_texts
from lodgelens.llm.license_templates import PHRASES, TEMPLATES
from lodgelens.operators.cleaning import prevent_filter_pushdown
from lodgelens.operators.joins import lookup_join

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NORMALIZATION_TABLE = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_PREFIX_ENTRY_SCHEMA = (
    "token string, template int, label string, template_at int, needed int, "
    "template_tokens array<string>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.85,
    block_words: int = 96,
) -> DataFrame:
    """Return the ``find_phrases`` columns plus license ``labels`` and a ``score`` per document.

    ``labels`` is the sorted, deduplicated union of the phrase and template labels. The score is 1
    if a phrase matches, otherwise the highest containment of any matched template, or 0 if none.

    The output has one row per input row, including duplicates and null ids, so empty input gives
    empty output. A null or empty text has no words and no labels. Long texts are not truncated.
    """
    template_matches = match_templates(docs, templates, min_containment, block_words)
    matches_by_doc = template_matches.groupBy(document_key()).agg(
        collect_set("label").alias("matched"), F.max("containment").alias("containment")
    )
    phrase_matches = find_phrases(docs, phrases)
    labels = array_union("base_labels", coalesce("matched", "base_labels"))
    score = when(col("n_base") > 0, 1.0).otherwise(coalesce("containment", lit(0.0)))
    return lookup_join(
        checkpoint(phrase_matches.select("*", document_key())),
        checkpoint(matches_by_doc),
        "key",
    ).select(
        *phrase_matches.columns,
        array_sort(labels).alias("labels"),
        score.alias("score"),
    )


def find_phrases(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Find occurrences of each phrase as consecutive words, ignoring ASCII case.

    Returns, for each row, ``doc_id``, ``text_hash``, ``n_words``, ``n_base`` (the match count),
    ``first_word`` and ``last_word`` (zero-based start positions of the first and last match) and
    ``base_labels``.
    """

    def find_occurrences(phrase: str, label: str) -> Column:
        words = _tokenise_string(phrase)

        def match_at(word: Column, pos: Column) -> Column:
            is_match = (word == words[0]) & (
                F.slice("words", pos + 1, len(words)) == lit(words)
            )
            occurrence = struct(
                pos.cast("bigint").alias("at"), lit(label).alias("label")
            )
            return when(is_match, occurrence)

        # Few texts contain every word of a phrase, so skip the positional scan for the rest.
        has_all_words = reduce(and_, (array_contains("words", word) for word in words))
        return when(
            has_all_words, array_compact(transform("words", match_at))
        ).otherwise(empty_matches)

    empty_matches = array().cast("array<struct<at: bigint, label: string>>")
    phrase_matches = _split(docs).select(
        "doc_id",
        "text_hash",
        size("words").cast("bigint").alias("n_words"),
        concat(empty_matches, *starmap(find_occurrences, phrases.items())).alias(
            "places"
        ),
    )
    return prevent_filter_pushdown(phrase_matches, ["places"]).select(
        "doc_id",
        "text_hash",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.at").alias("first_word"),
        array_max("places.at").alias("last_word"),
        array_sort(array_distinct("places.label")).alias("base_labels"),
    )


def match_templates(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.85,
    block_words: int = 96,
) -> DataFrame:
    """Find all pairs of a block and a ``(label, text)`` template that meet ``min_containment``.

    Blocks are sliding windows with a stride of ``block_words / 2`` words, stopping once one reaches
    the end of the text, so any passage no longer than the stride fits in a single block. Returns
    ``doc_id``, ``text_hash``, ``block_start``, ``template`` (its index in ``templates``), ``label``
    and ``containment``.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must lie above 0 and up to 1")
    if block_words < 2:
        raise ValueError("a block needs at least two words")
    token_sets = [set(_tokenise_string(text)) for _, text in templates]
    vocabulary = _sort_tokens_by_frequency(docs, set().union(*token_sets))
    rank = {token: pos for pos, token in enumerate(vocabulary)}

    entries = []
    for template_id, ((label, _), token_set) in enumerate(zip(templates, token_sets)):
        tokens = sorted(token_set, key=rank.get)
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(tokens))
        metadata = {
            "template": template_id,
            "label": label,
            "needed": min_overlap,
            "template_tokens": tokens,
        }
        prefix = tokens[: len(tokens) - min_overlap + 1]
        entries += [
            {"token": token, "template_at": pos} | metadata
            for pos, token in enumerate(prefix)
        ]
    prefix_index = docs.sparkSession.range(1).select(
        inline(_struct_array_literal(entries, _PREFIX_ENTRY_SCHEMA))
    )

    # Only template tokens can add to an overlap, so reduce each block to those, in frequency order.
    blocks = _find_candidate_blocks(
        _split(docs), block_words, sorted({entry["token"] for entry in entries})
    )
    sorted_tokens = array_intersect(split(lit(" ".join(vocabulary)), " "), "block")
    probes = prevent_filter_pushdown(
        blocks.withColumn("tokens", sorted_tokens).drop("block"), ["tokens"]
    )
    global_min_overlap = min((entry["needed"] for entry in entries), default=1)
    prefix = F.slice(
        "tokens", 1, greatest(size("tokens") - global_min_overlap + 1, lit(0))
    )
    candidates = (
        probes.select("*", posexplode(prefix).alias("at", "token"))
        .join(broadcast(prefix_index), "token")
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - at, size(template_tokens) - template_at) >= needed"
        )
    )
    shared_tokens = array_intersect("tokens", "template_tokens")
    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the first.
    verified = prevent_filter_pushdown(
        candidates.withColumn("shared", shared_tokens), ["shared"]
    ).filter("shared[0] = token AND size(shared) >= needed")
    containment = (size("shared") / size("template_tokens")).alias("containment")
    return verified.select(
        "doc_id", "text_hash", "block_start", "template", "label", containment
    )


def _tokenise_column() -> Column:
    """Split ``text`` into normalised words. ``translate`` is much faster here than a regex."""
    return array_remove(split(translate("text", *_NORMALIZATION_TABLE), " "), "")


def _tokenise_string(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_TABLE)).split(" ")
        if word
    ]


def _split(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", text_hash(), _tokenise_column().alias("words")
    )


def _struct_array_literal(rows: list[dict], schema: str) -> Column:
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def _sort_tokens_by_frequency(docs: DataFrame, tokens: set[str]) -> list[str]:
    """Sort tokens by ascending corpus frequency, breaking ties lexicographically."""
    words = select_texts(docs).select(explode(_tokenise_column()).alias("token"))
    counts = dict(
        words.filter(col("token").isin(sorted(tokens)))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(tokens, key=lambda token: (counts.get(token, 0), token))


def _find_candidate_blocks(
    texts: DataFrame, block_words: int, prefix_tokens: list[str]
) -> DataFrame:
    """Return the blocks of each text that contain at least one template prefix token."""
    stride = block_words // 2

    def has_prefix_token(words: Column) -> Column:
        return exists(words, lambda word: word.isin(prefix_tokens))

    def slice_block(start: Column) -> Column:
        words = F.slice("words", start + 1, block_words)
        return struct(start.cast("bigint").alias("block_start"), words.alias("block"))

    max_start = greatest(size("words") - block_words + stride - 1, lit(0))
    blocks = transform(sequence(lit(0), max_start, lit(stride)), slice_block)
    candidates = F.filter(blocks, lambda block: has_prefix_token(block["block"]))
    return texts.select(
        "doc_id", "text_hash", inline(when(has_prefix_token(col("words")), candidates))
    )
