"""Corpus pipeline tests. The corpus and its single toxic word are synthetic."""

import json
from itertools import accumulate
from pathlib import Path

import pytest

import corpus_pipeline
from lotline.llm.frames import SMALL_ARROW_BATCHES
from lotline.llm.stages import CheckpointedTables, InputMismatchError, TemporaryTables
from lotline.llm.token_files import read_token_files
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
    words,
)
from tests.llm.test_decontamination import benchmark
from tests.support import records, collect_sorted_tuples

TOXIC = set(range(100, 400, 10))
COPIES = {400, 401}
LEAKED = {402}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: random_text(doc_id, 150) + " snarf" * (doc_id in TOXIC)
        for doc_id in range(100, 400)
    }
    texts |= {
        400: texts[101],
        401: " ".join(apply_random_edits(words(102, 150), 1, 1)),
        402: random_text(402, 99) + random_text(900, 15),
    }
    rows = [
        (doc_id, text, "web" if doc_id % 4 else "books")
        for doc_id, text in texts.items()
    ]
    docs_df = edge_case_documents(spark).unionByName(
        documents(spark, rows), allowMissingColumns=True
    )
    docs_df.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.range(100, 300).selectExpr(
        "id as doc_id", "int(id % 10 = 0) as toxic"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    benchmark(spark, [(1, random_text(900, 30))]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_reads_previous_stage_output(spark, tables, tmp_path, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, *args):
            stage_inputs.append(docs_df)
            return stage(spark, docs_df, *args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(
        spark, tables, str(tmp_path), str(work_dir := tmp_path / "work")
    )
    written = collect_sorted_tuples(result_df, "start", "doc_id", "n_tokens")
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        {row[0] for row in collect_sorted_tuples(df, "doc_id")} for df in stage_inputs
    )
    assert all(df.dtypes == stage_inputs[0].dtypes for df in stage_inputs)
    assert (
        raw - non_toxic,
        non_toxic - deduplicated,
        deduplicated - decontaminated,
    ) == (TOXIC, COPIES | {4, None}, LEAKED)
    assert mixed < decontaminated
    ids_in_file_order = [
        row["doc_id"]
        for path in sorted(stage_inputs[-1].inputFiles())
        for row in records(spark.read.parquet(path))
    ]
    assert [row[1] for row in written] == ids_in_file_order != sorted(ids_in_file_order)
    assert [row[0] for row in written] == [
        0,
        *accumulate(row[2] for row in written[:-1]),
    ]
    assert read_token_files(spark, str(tmp_path)).count() == len(mixed)
    assert json.loads((work_dir / "mixing.json").read_text())["documents"] == len(mixed)

    stage_inputs.clear()
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, tables, work_folder=str(work_dir))
    ) == collect_sorted_tuples(result_df)
    assert len(stage_inputs) == 1


def test_resume_reruns_interrupted_stage_and_skips_completed_stage(spark, tmp_path):
    def open_checkpoints(input_dir="tables"):
        return CheckpointedTables(spark, str(tmp_path), input_dir)

    with pytest.raises(Exception, match="Planned stop"):
        open_checkpoints().saved(
            "first",
            lambda: spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('Planned stop')) id"
            ),
        )
    assert collect_sorted_tuples(
        open_checkpoints().saved("first", lambda: spark.range(9))
    ) == list(zip(range(9)))
    assert collect_sorted_tuples(
        open_checkpoints().saved("first", pytest.fail)
    ) == list(zip(range(9)))
    with pytest.raises(InputMismatchError):
        open_checkpoints("others").saved("first", pytest.fail)


def test_temporary_tables_keep_only_latest_table_and_preserve_session_config(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    temp_tables = TemporaryTables(spark)
    initial_paths = set(checkpoint_dir.iterdir())
    batch_bytes = spark.conf.get(SMALL_ARROW_BATCHES[0])
    first_df = temp_tables.saved("first", lambda: spark.range(9))
    second_df = temp_tables.saved("second", lambda: first_df.where("id < 2"))
    assert (
        collect_sorted_tuples(second_df) == [(0,), (1,)]
        and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    )
    temp_tables.close()
    assert (
        set(checkpoint_dir.iterdir()) == initial_paths
        and spark.conf.get(SMALL_ARROW_BATCHES[0]) == batch_bytes
    )


def test_all_stages_handle_empty_input(spark, tables):
    empty_df = edge_case_documents(spark).limit(0)
    assert all(
        records(stage(spark, empty_df, tables)) == []
        for _, stage in corpus_pipeline.STAGES
    )
