"""Document quality scoring with weak supervision.

Heuristic rules act as labelling functions: each votes good or bad on a document, or abstains.
Expectation-maximisation (EM) estimates each rule's accuracy from the agreement between rules, so
no ground-truth labels are needed (Dawid and Skene 1979; Ratner et al. 2016). A document is scored
by its posterior probability of being good, so one unreliable rule cannot reject it.

The texts are scanned once and never shuffled. Fitting uses only the document count per vote
pattern, and there are at most ``3 ** n_rules`` patterns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from lodgelens.llm import arrays
from lodgelens.llm.corpus import checkpoint, text_hash, select_texts

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 5

# Regex patterns for the character-count and word-count signals.
_CHARACTER_SIGNAL_PATTERNS = {"n_symbols": r"[#*$%&|<>]", "n_non_letters": r"[^\pL\pM]"}
_WORD_SIGNAL_PATTERNS = {
    "n_plain_words": r"""^[("'“‘«¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*[)"'”’»]?[.,;:!?]?[)"'”’»]?$""",
    "n_short_words": r"^\p{Ll}{1,3}[.,;:]?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_marked_words": r"^[^\pL\pN]+$|[!?#*$%&|<>]{2}",
}
_SIGNALS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_lines",
    "n_ended_lines",
    *_CHARACTER_SIGNAL_PATTERNS,
    *_WORD_SIGNAL_PATTERNS,
)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes on the signal ratio ``part / whole``.

    Votes good inside ``good_within`` and bad outside the wider ``bad_outside`` range. Abstains in
    between, or when ``whole`` is below ``min_whole``.
    """

    name: str
    part: str
    whole: str
    good_within: tuple[float, float]
    bad_outside: tuple[float, float]
    min_whole: int = 1

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        return (
            when(col(self.whole) < self.min_whole, ABSTAIN)
            .when(ratio.between(*self.good_within), GOOD)
            .when(~ratio.between(*self.bad_outside), BAD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.03), (0, 0.1)),
    QualityRule("letters", "n_non_letters", "word_chars", (0, 0.1), (0, 0.25)),
    QualityRule("plain_words", "n_plain_words", "n_words", (0.85, 1), (0.7, 1)),
    QualityRule(
        "function_words", "n_short_words", "n_words", (0.15, 1), (0.08, 1), min_whole=30
    ),
    QualityRule("capitals", "n_capital_words", "n_words", (0, 0.15), (0, 0.5)),
    QualityRule("stray_marks", "n_marked_words", "n_words", (0, 0.05), (0, 0.2)),
    QualityRule("word_length", "word_chars", "n_words", (3, 8), (2, 12)),
    QualityRule(
        "dominant_word", "n_top_word", "n_words", (0, 0.15), (0, 0.3), min_whole=20
    ),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.05), (0, 0.2)),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), min_whole=3
    ),
    QualityRule("sentence_ends", "n_ended_lines", "n_lines", (0.7, 1), (0.3, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's per-class accuracy."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and per-rule log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.prior / (1 - self.prior))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        prior_log_odds, good_llr, bad_llr = self.evidence()
        log_odds = lit(prior_log_odds)
        for index, (good, bad) in enumerate(
            zip(good_llr.tolist(), bad_llr.tolist(), strict=True)
        ):
            vote = votes[index]
            log_odds += when(vote == GOOD, good).when(vote == BAD, bad).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return each document's signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability of being good. ``base_failed`` flags documents that
    are too short or too repetitive to train on, regardless of the votes. Other documents are kept
    if ``quality >= min_probability``.

    Returns one row per input row, including duplicates and null ids; empty input gives an empty
    result. Null or empty texts have no words and fail. Long texts are not truncated.
    """
    votes_df = checkpoint(
        compute_text_signals(docs).withColumn(
            "votes", array(*(rule.vote() for rule in rules))
        )
    )
    model = fit_label_model(votes_df, len(rules))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": failed}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    assumed_accuracy: float = 0.75,
    smoothing: float = 0.002,
) -> LabelModel:
    """Fit a label model to the ``votes`` of all rows using expectation-maximisation.

    Each class gets a pseudo-count of ``smoothing`` times the corpus size, on which every rule has
    ``assumed_accuracy``. This prevents a clean corpus of any size from being split into two
    spurious classes.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), n_rules
    )
    frequencies = np.array([count for _, count in pattern_counts], float)
    frequencies /= max(frequencies.sum(), 1)
    good_votes = votes == GOOD
    bad_votes = votes == BAD

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        correct_weight = weights @ is_correct + smoothing * assumed_accuracy
        return correct_weight / (weights @ (votes != ABSTAIN) + smoothing)

    initial_accuracy = np.full(n_rules, assumed_accuracy)
    model = LabelModel(0.5, initial_accuracy, initial_accuracy)
    # Initialise with a soft all-rules-must-pass filter: each bad vote halves the probability.
    p_good = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(500):
        good_weights = frequencies * p_good
        bad_weights = frequencies * (1 - p_good)
        accuracy_on_good = estimate_accuracy(good_weights, good_votes)
        # Clamp each rule to at least chance level so a bad vote never raises a document's score.
        accuracy_on_bad = np.maximum(
            estimate_accuracy(bad_weights, bad_votes), 1 - accuracy_on_good
        )
        prior = (good_weights.sum() + smoothing) / (frequencies.sum() + 2 * smoothing)
        model = LabelModel(prior, accuracy_on_good, accuracy_on_bad)
        prior_log_odds, good_llr, bad_llr = model.evidence()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior_log_odds + good_votes @ good_llr + bad_votes @ bad_llr))
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
            break
    return model


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and word, character, line and repetition counts per text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a five-word window that occurs at least twice in the text.
    """

    def compute_batch_signals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            counts = _compute_word_signals(batch["text"]) | _compute_line_signals(
                batch["text"]
            )
            keys = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(keys | {name: counts[name] for name in _SIGNALS})

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", "text_hash", *_SIGNALS))
    return (
        select_texts(docs)
        .select("*", text_hash())
        .mapInArrow(compute_batch_signals, schema)
    )


def _compute_word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = arrays.WordBatch.split(texts)
    word_ids, vocabulary = words.numbered()
    text_indices = arrays.parent_indices(words.bounds)
    per_word = {"word_chars": pc.utf8_length(vocabulary).to_numpy()}
    for name, pattern in _CHARACTER_SIGNAL_PATTERNS.items():
        per_word[name] = pc.count_substring_regex(vocabulary, pattern).to_numpy()
    for name, pattern in _WORD_SIGNAL_PATTERNS.items():
        per_word[name] = arrays.regex_match_mask(vocabulary, pattern)
    signals = {
        name: arrays.sums(value[word_ids], words.bounds)
        for name, value in per_word.items()
    }

    text_word_keys = text_indices << 32 | word_ids
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, unique_keys >> 32, counts)
    return signals | {
        "n_words": np.diff(words.bounds),
        "n_top_word": top_word_counts,
        "n_repeat_words": arrays.sums(
            _repeated_window_mask(text_word_keys, words.bounds), words.bounds
        ),
    }


def _repeated_window_mask(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows. Candidates are found by hash, then verified word by word."""
    starts = arrays.window_starts(bounds, REPEAT_WINDOW)
    hashes = arrays.hash_windows(arrays.mix64(words.astype(np.uint64)), REPEAT_WINDOW)[
        starts
    ]
    starts = starts[_find_duplicate_indices(hashes)]
    starts = starts[
        _find_duplicate_indices(
            *(words[starts + offset] for offset in range(REPEAT_WINDOW))
        )
    ]
    return arrays.range_coverage_mask(starts, starts + REPEAT_WINDOW, len(words))


def _find_duplicate_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the indices whose composite key occurs more than once."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    is_start = arrays.run_start_mask(*(key[order] for key in keys))
    return order[~(is_start & np.roll(is_start, -1))]


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    bounds = arrays.sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
    has_word = arrays.regex_match_mask(lines, r"[^\x20\x09-\x0D]")
    text_line_keys = (
        arrays.parent_indices(bounds) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    n_distinct = np.bincount(
        np.unique(text_line_keys[has_word]) >> 32, minlength=len(texts)
    )
    ends_sentence = arrays.regex_match_mask(
        lines, r"""(^|[^!?])[.!?。！？][)"'”’»]?\s*$"""
    )
    return {
        "n_lines": arrays.sums(has_word, bounds),
        "n_dup_lines": arrays.sums(has_word, bounds) - n_distinct,
        "n_ended_lines": arrays.sums(ends_sentence, bounds),
    }
