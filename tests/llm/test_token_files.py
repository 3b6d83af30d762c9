"""Tests for token store round trips, the file format and the piecewise encoder."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lodgelens.llm import queries, token_files
from lodgelens.llm.encoding import Encoder
from lodgelens.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.corpora import make_corpus, numbered, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"aZé1.'\t\n\r\x0b\x1c\x7f\x85\xa0  　中😀",
    " ",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_level(vocabularies):
    return str(vocabularies / queries.VOCABULARY_FILE)


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(vocabularies, name):
    tokenizer_json = (vocabularies / name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, max_pieces=200)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_round_trips_all_rows_in_doc_id_order(
    spark, as_folder, byte_level, either_size
):
    rows = make_edge_case_rows()
    result = queries.token_output(spark, as_folder(documents=make_corpus(spark, rows)))
    stored_rows = result.orderBy("start").collect()
    expected = [
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(
            rows, reference_token_ids(byte_level, [row[1] for row in rows])
        )
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows], expected
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_only_requested_frames_are_read(spark, tmp_path, byte_level):
    texts = [generate_text(seed, 50) for seed in range(30)]
    folder = tmp_path / "a store 100%"
    token_files.write_tokens(
        make_corpus(spark, numbered(texts)), str(folder), byte_level
    )
    file = min(folder.glob("data/*.zst"))
    content = bytearray(file.read_bytes())
    content[20] ^= 0xFF
    file.write_bytes(content)

    requested_rows = token_files.read_tokens(
        spark, str(folder), [29, 3, 4, 777]
    ).collect()
    ids = reference_token_ids(byte_level, texts)
    assert {
        row.doc_id: (row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in requested_rows
    } == {doc_id: (sum(map(len, ids[:doc_id])), ids[doc_id]) for doc_id in (3, 4, 29)}
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        token_files.read_tokens(spark, str(folder), [0]).collect()


def test_full_files_roll_over_and_orphan_files_are_ignored(spark, tmp_path, byte_level):
    docs = make_corpus(spark, numbered(["hello world " * 100_000] * 3))
    manifest = token_files.write_tokens(
        docs, str(tmp_path), byte_level, end_id=70_000, tokens_per_file=1000
    )
    (tmp_path / "data" / "left-by-a-lost-task.zst").write_bytes(b"half a file")
    stored_rows = (
        token_files.read_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert manifest.count() == 3
    assert [(row.start, np.frombuffer(row.ids, "<u4")[-1]) for row in stored_rows] == [
        (200_002 * n, 70_000) for n in range(3)
    ]
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs, str(tmp_path), byte_level)


def test_files_are_valid_zstandard_with_seek_table():
    stream = io.BytesIO()
    records = [b"first" * 9, b"second", b"third"]
    writer = SeekableWriter(stream)
    for record in records:
        writer.append(record)
    writer.finish(b"about")
    content = stream.getvalue()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(records)
    assert content[-9:] == bytes.fromhex("04000000 80 b1ea928f")
    reader = SeekableReader(stream)
    assert (reader.metadata, list(reader.records(np.array([0, 2])))) == (
        b"about",
        records[::2],
    )
    with pytest.raises(ValueError, match="checksum differs"):
        corrupted_reader = SeekableReader(
            io.BytesIO(content.replace(b"second", b"secund"))
        )
        list(corrupted_reader.records(np.array([1])))
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(content[:-1]))


def test_empty_corpus_produces_empty_store(spark):
    assert queries.export_tokens(make_corpus(spark, [])).collect() == []
