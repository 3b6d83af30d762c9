"""Secret detection using three regex patterns plus a conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, its neighbours
and the file type. It is trained on a bounded sample. Scanning takes a single pass with no
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelens.llm import arrays
from lodgelens.llm.corpus import passage, sample_documents, select_texts
from lodgelens.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from lodgelens.llm.secret_examples import LabelledExample, generate_synthetic_examples
from lodgelens.llm.secret_features import N_SLOTS, SLOT_SIZE, TokenBatch

# Secret kind -> (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGER_KIND = "crf"
KINDS = (*PATTERNS, TAGGER_KIND)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_CHUNK_BYTES = 2**19
# Training keeps a context window around secrets, digits and rare symbols, and downsamples the rest.
_CONTEXT_TOKENS, _ORDINARY_SHARE = 3, 0.02


def train_tagger(
    docs: DataFrame,
    labelled: Sequence[LabelledExample] = (),
    n_examples: int = 1500,
    passage_chars: int = 1000,
    seed: int = 42,
) -> LinearChainCRF:
    """Train the tagger on ``n_examples`` synthetic examples plus any ``labelled`` ones.

    Secrets are injected into random passages of up to ``passage_chars`` characters, sampled from
    at most ``n_examples`` documents. Regex matches in the examples are also labelled as secrets.
    If the corpus is empty, the synthetic examples contain only generated strings.
    """
    sample_df = sample_documents(select_texts(docs), n_examples, seed=seed).select(
        passage(passage_chars)
    )
    passages = sorted(row.passage for row in sample_df.collect())
    examples = [*generate_synthetic_examples(passages, n_examples, seed), *labelled]
    tokens = TokenBatch(pa.array([example.text for example in examples], pa.string()))
    tags = _build_target_tags(tokens, examples)

    is_rare_byte = np.isin(tokens.data, list(b"0123456789=:_/(\"'"))
    is_anchor = (tags != OUTSIDE) | np.logical_or.reduceat(is_rare_byte, tokens.starts)
    is_anchor |= np.random.default_rng(seed).random(len(tags)) < _ORDINARY_SHARE
    is_anchor |= (np.diff(tokens.bounds) < 64)[arrays.parent_indices(tokens.bounds)]
    train_mask = np.convolve(is_anchor, np.ones(2 * _CONTEXT_TOKENS + 1), "same") > 0
    is_start = tokens.starts_line | ~np.roll(train_mask, 1)
    slots = np.stack([features[train_mask] for features in tokens.features()])
    return fit_crf(slots, tags[train_mask], is_start[train_mask], N_SLOTS * SLOT_SIZE)


def find_secrets(
    docs: DataFrame, tagger: LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Return each document's secret ``spans`` as ``(kind, start, end)`` structs.

    Offsets are in code points and ends are exclusive. All regex matches are included. The tagger
    adds spans of kind ``crf`` that the matches do not already cover. Spans are sorted by start,
    with ties broken by the order of ``KINDS``.

    An ``assign`` span covers only the value, which is the part to redact. With ``whole_matches``
    it starts at the name instead and covers all of ``token = value``.

    Returns one row per input row, regardless of id; empty input gives an empty result. Null or
    empty texts have no spans. Long texts are not truncated.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, _CHUNK_BYTES):
            spans = pa.array(
                _find_all_spans(batch["text"], tagger, whole_matches),
                pa.list_(_SPAN_TYPE),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return select_texts(docs).mapInArrow(scan_batches, schema)


def find_pattern_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum secret length.

    A span covers only the secret, or the full match if ``whole_matches`` is set.
    """
    return [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]


def _find_all_spans(
    texts: pa.Array, tagger: LinearChainCRF, whole_matches: bool
) -> list[list[tuple[str, int, int]]]:
    spans = [[] for _ in range(len(texts))]
    # Prefilter candidate texts with Arrow's regex engine, which is much faster than Python's.
    any_pattern = "|".join(f"(?:{pattern})" for pattern, _ in PATTERNS.values())
    for row in np.flatnonzero(arrays.regex_match_mask(texts, any_pattern)).tolist():
        spans[row] = find_pattern_spans(texts[row].as_py(), whole_matches)
    for row, start, end in _predict_spans(TokenBatch(texts), tagger):
        spans[row].append((TAGGER_KIND, start, end))
    return [
        list(_sort_and_deduplicate_spans(row_spans)) if row_spans else row_spans
        for row_spans in spans
    ]


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != TAGGER_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _predict_spans(
    tokens: TokenBatch, tagger: LinearChainCRF
) -> Iterator[tuple[int, int, int]]:
    """Return ``(row, start, end)`` for each predicted secret, with offsets in code points."""
    tags = tagger.decode(tagger.emissions(tokens.features()), tokens.starts_line)
    is_secret = tags != OUTSIDE
    continues_span = (tags == INSIDE) & np.roll(is_secret, 1) & ~tokens.starts_line
    starts = tokens.starts[is_secret & ~continues_span]
    ends = tokens.ends[is_secret & ~np.roll(continues_span, -1)]
    rows = np.searchsorted(tokens.text_bounds, starts, "right") - 1
    continuation_bytes = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (tokens.text_bounds[rows], starts, ends)
    )
    return zip(
        rows.tolist(), (starts - text_starts).tolist(), (ends - text_starts).tolist()
    )


def _build_target_tags(
    tokens: TokenBatch, examples: Sequence[LabelledExample]
) -> np.ndarray:
    tags = np.full(len(tokens.starts), OUTSIDE)
    for (text, spans), text_start in zip(examples, tokens.text_bounds):
        for span in [*(match[1:] for match in find_pattern_spans(text)), *spans]:
            start, end = (text_start + len(text[:offset].encode()) for offset in span)
            start_token = tokens.ends.searchsorted(start, "right")
            end_token = tokens.starts.searchsorted(end)
            tags[start_token:end_token] = INSIDE
            tags[start_token:end_token][:1] = BEGIN
    return tags
