"""Tests for shared operator utilities: text parsing, array helpers, packets and task serialization."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from lodgelens.llm import arrays, quality
from lodgelens.llm.corpus import drop_documents, checkpoint
from lodgelens.llm.packets import VARINT, PacketCodec
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0\x00é")))
def test_splits_words_on_ascii_whitespace_only(texts):
    batch = arrays.WordBatch.split(pa.array(["skipped", *texts])[1:])
    words = batch.strings.to_pylist()
    assert [words[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])] == [
        *map(words_of, texts)
    ]


def test_string_hashes_are_distinct_and_independent_of_row_order():
    strings = [
        f"{'x' * n}{suffix}" for n in range(30) for suffix in ("", "\0", "\0\0", "y")
    ]
    strings += ["12345678abcdefgh", "abcdefgh12345678", *EDGE_CASE_TEXTS[2:]]
    hashes = arrays.hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    assert list(arrays.hash_strings(pa.array(strings[::-1]))) == list(hashes[::-1])


@hypothesis_settings
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 13))
def test_window_hashes_match_iff_windows_are_equal(items, width):
    hashes = arrays.hash_windows(arrays.mix64(np.array(items, np.uint64)), width)
    windows = [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2**63 - 1))))
def test_packet_round_trip_preserves_records_and_order(records):
    codec = PacketCodec(plain="<i8", small=VARINT)
    receivers, values = np.array(sorted(records), np.int64).reshape(-1, 2).T
    packets = codec.pack(7, receivers, plain=values, small=values)
    assert packets["receiver"].to_pylist() == sorted(set(receivers))
    unpacked = {name: column.tolist() for name, column in codec.unpack(packets).items()}
    assert unpacked == {
        "sender": [7] * len(values),
        "plain": [*values],
        "small": [*values],
    }


def test_handles_invalid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff2062c3') AS text")
    quality_df = quality.assess_quality(docs_df)
    assert quality_df["n_words", "word_chars"].collect() == [(2, 4)]
    assert drop_documents(docs_df, quality_df).count() == 0


def test_checkpoint_preserves_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    checkpointed_df = checkpoint(spark.range(100).repartition(3, "id"))
    assert (
        checkpointed_df.count(),
        checkpointed_df.count(),
        spark.conf.get(conf_key),
    ) == (100, 100, original_value)


def test_pickled_task_runs_without_library_installed():
    script = """
import pickle, sys, pyarrow
sys.modules["lodgelens"] = None
print(pickle.load(sys.stdin.buffer)(pyarrow.array(["a b"]))["n_words"])
"""
    pickled_task = cloudpickle.dumps(quality._compute_word_signals)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task
        ).strip()
        == b"[2]"
    )
