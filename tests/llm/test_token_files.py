import io
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from lotline.llm import tokenizing
from lotline.llm.queries import load_vocabulary
from lotline.llm.seekable import CorruptTokenFileError, TokenFileReader, TokenFileWriter
from lotline.llm.token_files import read_token_files, write_token_files
from lotline.llm.tokenizing import TextEncoder, TokenizerSpec
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import records


def reference_token_ids(tokenizer_spec, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_spec.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, tokenizer_spec.end_id] for encoding in encodings]


def make_small_token_file() -> bytearray:
    writer = TokenFileWriter(stream := io.BytesIO(), 4)
    for doc_id in (7, None, -3):
        writer.add(doc_id, np.arange(70_000, 70_020))
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_reader_returns_only_tokens():
    with zstandard.ZstdDecompressor().stream_reader(
        bytes(make_small_token_file()), read_across_frames=True
    ) as reader:
        assert (
            np.frombuffer(reader.readall(), "<u4").tolist()
            == list(range(70_000, 70_020)) * 3
        )


def test_corruption_is_detected_and_isolated_to_its_frame():
    content = make_small_token_file()
    content[20] ^= 1
    reader = TokenFileReader(io.BytesIO(content))
    assert reader.doc_ids.to_pylist() == [7, None, -3] and reader.tokens(1)[0] == 70_000
    with pytest.raises(CorruptTokenFileError):
        reader.tokens(0)
    for truncated in (content[:-1], content[1:], content[:4]):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(truncated))


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 400)
    texts = [
        None,
        "",
        " ",
        "It's 42!\r\nΣΑΣ İ é ́a b\x1c\x85c",
        "x<|endoftext|>y 's\x0b'll 😀",
        random_text(1, 99),
    ]
    byte_level_spec = TokenizerSpec.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=70_000
    )
    for tokenizer_spec in (load_vocabulary(), byte_level_spec):
        encoder = TextEncoder(tokenizer_spec)
        expected = reference_token_ids(tokenizer_spec, texts)
        for count in (1, 4, 5, 6, 6):
            tokens, bounds = encoder.encode(
                pa.array(texts[:count], pa.string()).fill_null("")
            )
            assert [ids.tolist() for ids in np.split(tokens, bounds[1:-1])] == expected[
                :count
            ]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    output_dir = str(tmp_path / "a b")
    tokenizer_spec = load_vocabulary()
    write_token_files(
        edge_case_documents(spark), output_dir, tokenizer_spec, file_tokens=300
    )
    rows = sorted(
        records(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    actual = sorted(
        (str(row["doc_id"]), np.frombuffer(row["tokens"], "<u4").tolist())
        for row in rows
    )
    ids, texts, _ = zip(*EDGE_CASE_ROWS)
    assert actual == sorted(
        zip(map(str, ids), reference_token_ids(tokenizer_spec, texts))
    )
    with pytest.raises(FileExistsError):
        write_token_files(edge_case_documents(spark), output_dir, tokenizer_spec)
    write_token_files(
        edge_case_documents(spark).limit(0), str(tmp_path / "empty"), tokenizer_spec
    )
    assert records(read_token_files(spark, str(tmp_path / "empty"))) == []


def test_read_by_doc_id_skips_other_frames_and_unlisted_files(spark, tmp_path):
    docs_df = documents(spark, [random_text(seed, 30) for seed in range(30)])
    files = records(write_token_files(docs_df, str(tmp_path), load_vocabulary()))
    requested_ids = [entry["max_doc_id"] for entry in files]
    expected = [
        row
        for row in records(read_token_files(spark, str(tmp_path)))
        if row["doc_id"] in requested_ids
    ]
    # Corrupt the first frame of every file and simulate an orphaned file from a failed task.
    for entry in files:
        (tmp_path / entry["file"]).write_bytes(
            bytes(8) + (tmp_path / entry["file"]).read_bytes()[8:]
        )
    (tmp_path / "tokens-000000-0000-abandoned.zst").write_bytes(b"half")
    assert (
        records(read_token_files(spark, str(tmp_path), [*requested_ids, 999]))
        == expected
        and len(expected) == 3
    )
