"""Tests for the string kernel on texts that span multiple blocks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.llm import language_id
from tests.llm.corpora import generate_text

LANDMARKS = language_id.Landmarks(
    pa.array([generate_text(seed, 60) for seed in range(3)]), max_gram=4
)


@pytest.mark.parametrize("block_chars", [1, 2, 7, 100])
def test_kernel_is_independent_of_block_boundaries(monkeypatch, block_chars):
    texts = pa.array(
        [
            generate_text(0, 60),
            "",
            "é",
            generate_text(5, 40) + " \U0001f600 Straße",
            "a",
        ]
    )
    expected = LANDMARKS.kernel_times(texts, np.eye(3))
    monkeypatch.setattr(language_id, "_BLOCK_CHARS", block_chars)
    assert (LANDMARKS.kernel_times(texts, np.eye(3)) == expected).all()


def test_peak_memory_is_bounded_relative_to_text_size():
    text = generate_text(7, 2000) * 400
    tracemalloc.start()
    try:
        LANDMARKS.kernel_times(pa.array([text]), np.eye(3))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * len(text)
