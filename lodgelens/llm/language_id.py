"""Language identification with string kernels and kernel ridge regression.

The blended-spectrum presence kernel (Ionescu et al. 2014) counts the distinct character n-grams
two texts share, up to a maximum length, normalised by the geometric mean of their individual
n-gram counts. The Nyström method (Williams and Seeger 2001) approximates the full kernel matrix
using kernel values against a few landmark passages. One ridge regression per language is fitted
on these features, from sufficient statistics computed in Spark.

Prediction is a single pass with no shuffle: it multiplies each batch's n-gram presence matrix by
the landmark presence matrix and the coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lodgelens.llm import arrays
from lodgelens.llm.corpus import passage, sample_documents, checkpoint, select_texts
from lodgelens.session import collect_small

UNDETERMINED = "und"

_CHUNK_BYTES = 2**17
_BLOCK_CHARS = 2**18
_TEXTS_PER_PRODUCT = 64
# Width of an n-gram hash in bits. The remaining high bits of a key store the text index.
_GRAM_BITS = 44
_NUM_FIT_TASKS = 16
_LETTERS_OR_SPACE = np.uint8(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)]
)


class Landmarks:
    """Bit-packed n-gram presence matrix of the landmark passages."""

    def __init__(self, passages: pa.Array, max_gram: int) -> None:
        self.max_gram = max_gram
        ngrams, offsets = _distinct_ngrams(passages, max_gram)
        self._vocabulary, rows = np.unique(ngrams, return_inverse=True)
        self._scales = 1 / np.sqrt(np.diff(offsets))
        self._presence = np.zeros(
            (len(self._vocabulary), (len(passages) + 7) // 8), np.uint8
        )
        landmark_indices = arrays.parent_indices(offsets)
        np.add.at(
            self._presence,
            (rows, landmark_indices >> 3),
            (128 >> (landmark_indices & 7)).astype(np.uint8),
        )

    def kernel_times(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix and multiply it by ``matrix``."""
        ngrams, offsets = _distinct_ngrams(texts, self.max_gram)
        rows = np.searchsorted(self._vocabulary, ngrams) % len(self._vocabulary)
        in_vocabulary = self._vocabulary[rows] == ngrams
        rows = rows[in_vocabulary]
        row_offsets = arrays.sizes_to_offsets(in_vocabulary)[offsets]
        shared_counts = []
        for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
            batch_offsets = row_offsets[start : start + _TEXTS_PER_PRODUCT + 1]
            columns = pa.array(
                rows[batch_offsets[0] : batch_offsets[-1]]
            ).dictionary_encode()
            presence = np.zeros(
                (len(batch_offsets) - 1, len(columns.dictionary)), np.float32
            )
            presence[
                arrays.parent_indices(batch_offsets), columns.indices.to_numpy()
            ] = 1
            packed = self._presence[columns.dictionary.to_numpy()]
            shared_counts.append(
                presence
                @ np.unpackbits(packed, 1, len(self._scales)).astype(np.float32)
            )
        return (
            np.vstack(shared_counts) * self._scales / np.sqrt(np.diff(offsets))[:, None]
        ) @ matrix


@dataclass(frozen=True)
class LanguageClassifier:
    """Fitted classifier. ``coefficients`` has one row per landmark and one column per language."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        raw_scores = self.landmarks.kernel_times(texts, self.coefficients)
        scores = np.maximum(raw_scores, 1e-12)
        has_letter = arrays.regex_match_mask(texts, r"\pL")
        label_indices = np.where(
            has_letter, raw_scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return labels, np.round(has_letter * scores.max(axis=1) / scores.sum(axis=1), 6)


def fit_language_classifier(
    labelled_docs: DataFrame,
    rows_per_language: int = 2000,
    n_landmarks: int = 256,
    landmark_chars: int = 600,
    max_gram: int = 4,
    ridge: float = 1e-5,
    seed: int = 42,
    max_languages: int = 2000,
) -> LanguageClassifier:
    """Fit a classifier on ``(doc_id, text, lang)`` rows with a label and at least one letter.

    Training uses a deduplicated random sample of at most ``rows_per_language`` full texts per
    language. ``n_landmarks`` is split evenly across languages, with at least one each. A landmark
    is a random passage of up to ``landmark_chars`` characters from the sample. These settings
    bound the model size, and exceeding ``max_languages`` raises an error. If there are no valid
    rows, the returned classifier has no languages.
    """
    valid_docs = select_texts(labelled_docs, "lang").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    sample = checkpoint(
        sample_documents(valid_docs, rows_per_language, ("lang",), seed).repartition(
            _NUM_FIT_TASKS
        )
    )
    language_counts = dict(collect_small(sample.groupBy("lang").count(), max_languages))
    if not language_counts:
        return LanguageClassifier()
    languages = tuple(sorted(language_counts))
    landmark_docs = sample.filter(col("draw") <= max(n_landmarks // len(languages), 1))
    passages = arrays.combine_chunks(
        landmark_docs.select(passage(landmark_chars)).toArrow()[0]
    ).sort()
    landmarks = Landmarks(passages, max_gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.kernel_times(passages, np.eye(len(passages)))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-9] / np.sqrt(
        eigenvalues[eigenvalues > 1e-9]
    )
    rank = whitening.shape[1]

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((rank, rank + len(languages)))
        for batch in arrays.rebatch_by_bytes(batches, _CHUNK_BYTES):
            features = landmarks.kernel_times(batch["text"], whitening)
            label_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            sums += features.T @ np.hstack(
                [features, np.eye(len(languages))[label_indices]]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sample.mapInArrow(sum_products, "sums binary").collect()
    sums = sum(np.frombuffer(row.sums).reshape(rank, -1) for row in partial_sums)
    penalty = ridge * sum(language_counts.values()) * np.eye(rank)
    weights = np.linalg.solve(sums[:, :rank] + penalty, sums[:, rank:])
    return LanguageClassifier(languages, landmarks, whitening @ weights)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Predict ``lang_pred`` and a ``score`` from 0 to 1 using only each document's full text.

    The score is the predicted language's share of the positive regression outputs. Ties go to the
    first language in code point order. Null texts and texts with no letters get ``und`` with score
    0, as do all texts if the classifier has no languages. Returns one row per input row,
    regardless of its id.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, _CHUNK_BYTES):
            labels, scores = classifier.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
            )

    return select_texts(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def _distinct_ngrams(texts: pa.Array, max_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as a ragged array.

    Texts are lowercased and padded with a space on each side, and ASCII non-letters become spaces.
    Long texts are processed in overlapping blocks, keeping only their distinct n-grams in memory.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    normalised = _LETTERS_OR_SPACE[arrays.to_ragged_bytes(padded)[0]].tobytes().decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    offsets = arrays.sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    keys = np.zeros(0, np.uint64)
    for start in range(0, len(code_points), _BLOCK_CHARS):
        block = code_points[start : start + _BLOCK_CHARS + max_gram - 1].astype(
            np.uint64
        )
        keys = np.append(
            keys, _ngram_keys(block, np.clip(offsets - start, 0, len(block)), max_gram)
        )
        keys.sort()
        keys = keys[arrays.run_start_mask(keys)]
    text_prefixes = np.arange(len(offsets), dtype=np.uint64) << _GRAM_BITS
    return keys & np.uint64(2**_GRAM_BITS - 1), np.searchsorted(keys, text_prefixes)


def _ngram_keys(
    code_points: np.ndarray, offsets: np.ndarray, max_gram: int
) -> np.ndarray:
    """Pack the text index and n-gram hash into one key per n-gram length and end position."""
    text_starts = offsets[offsets < len(code_points)]
    text_prefixes = arrays.parent_indices(offsets).astype(np.uint64) << _GRAM_BITS
    keys = np.empty((max_gram, len(code_points)), np.uint64)
    hashes = np.zeros_like(code_points)
    for row in keys:
        # An n-gram that would cross the start of its text is truncated, duplicating a shorter one.
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = 0
        hashes = (hashes + code_points) * np.uint64(arrays.GOLDEN)
        np.bitwise_or(text_prefixes, hashes >> (64 - _GRAM_BITS), out=row)
    return keys
