"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes a session, the previous stage's output, and the input table directory. Its result is written to
Parquet and read back, so no stage depends on the executors that ran an earlier one. All stages except the last
preserve the input schema. Null and empty texts pass every filter, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py tables/ tokens/ --work work/
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from lotline.llm import decontamination, mixing, near_duplicates, queries, token_files
from lotline.llm.frames import SMALL_ARROW_BATCHES
from lotline.llm.stages import CheckpointedTables, TemporaryTables
from lotline.session import build_session
from lotline.sources.scratch import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop the documents it flags. Each row is scored on its own text."""
    # Inference is lazy and runs when the result is written, so this setting must stay in effect after the call.
    spark.conf.set(*SMALL_ARROW_BATCHES)
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of the documents that share 80% of their five-word shingles, and one row per non-null ID."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word sequence with a ``benchmark`` item. Keeps one row per non-null ID."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to their weights and sort rows into mix order. Null sources count as one source."""
    return mixing.mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize all rows in mix order and return each row's position, length and checksum in the token files.

    Without ``folder``, the files go to a shared scratch directory that lasts for the lifetime of the application.
    """
    return queries.tokenize_and_summarize(
        docs, folder or scratch_folder(spark, "tokens"), token_files.stored_order()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Pass ``token_folder`` to keep the token files.

    With ``work_folder``, each stage's output is checkpointed and a rerun skips completed stages. Use a new directory
    whenever the input changes. Without it, each intermediate table is released as soon as the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, output_stage) = STAGES
    with closing(
        CheckpointedTables(spark, work_folder, sf_dir)
        if work_folder
        else TemporaryTables(spark)
    ) as tables:
        for name, stage in preprocessing_stages:
            docs = tables.saved(name, partial(stage, spark, docs, sf_dir))
        return output_stage(spark, docs, sf_dir, token_folder)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("tokens", help="new folder for the token files")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's table, so that a stopped run can continue",
    )
    args = parser.parse_args(argv)
    summary_df = run(build_session(), args.tables, args.tokens, args.work)
    doc_count, token_count = summary_df.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(
        f"Wrote and verified {doc_count} documents with {token_count} tokens in {args.tokens}"
    )


if __name__ == "__main__":
    main()
