"""Intermediate tables between the stages of a long-running job. Each is nearly a full copy of the corpus."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotline.llm.frames import frugal_steps
from lotline.sources.filesystem import (
    Location,
    NewFolder,
    TemporaryFolder,
    literal_path,
)
from lotline.sources.scratch import get_checkpoint_dir

Stage = Callable[[], DataFrame]


class InputMismatchError(ValueError):
    """Raised when the work folder contains checkpoints from a run with a different input."""


class TemporaryTables:
    """Stores tables in the shared checkpoint directory. Each is deleted once the next is written, so at most two exist."""

    def __init__(self, spark: SparkSession):
        self._spark, self._latest = spark, None

    def saved(self, name: str, stage: Stage) -> DataFrame:
        folder = TemporaryFolder(self._spark, get_checkpoint_dir(self._spark), name)
        stage_df = _materialize_stage(self._spark, stage, folder)
        self.close()
        self._latest = folder
        return stage_df

    def close(self) -> None:
        if self._latest is not None:
            self._latest.remove()


class CheckpointedTables:
    """Persists tables in a work folder so that an interrupted job can resume after its last completed stage.

    A stage is complete once the marker ``<name>.json`` records its ``folder`` and ``documents`` count. Every attempt
    writes to a new folder, so nothing is overwritten and a partially written table is never read.
    """

    def __init__(self, spark: SparkSession, work_folder: str, input_folder: str):
        self._spark = spark
        self._work = Location(spark, work_folder)
        self._input = Location(spark, input_folder).absolute()

    def saved(self, name: str, stage: Stage) -> DataFrame:
        commit_marker = self._work.child(f"{name}.json")
        if not commit_marker.exists():
            stage_df = _materialize_stage(
                self._spark,
                stage,
                folder := NewFolder(self._spark, self._work.uri, name),
            )
            metadata = {
                "input": self._input,
                "folder": folder.name(),
                "documents": stage_df.count(),
            }
            commit_marker.create_atomically(
                json.dumps({**metadata, "schema": stage_df.schema.jsonValue()}).encode()
            )
        metadata = json.loads(commit_marker.read_bytes())
        if metadata["input"] != self._input:
            raise InputMismatchError(
                f"{self._work.uri} belongs to a run over {metadata['input']}. Name a new work folder."
            )
        return _read(
            self._spark,
            self._work.child(metadata["folder"]),
            StructType.fromJson(metadata["schema"]),
        )

    def close(self) -> None:
        """No-op: the user is responsible for deleting checkpointed tables."""


def _materialize_stage(
    spark: SparkSession, stage: Stage, folder: Location
) -> DataFrame:
    """Write a stage to Parquet and read it back. Scratch tables, shuffle files and settings are scoped to the stage."""
    with frugal_steps(spark):
        stage_df = stage()
        stage_df.write.parquet(f"{folder.uri}/rows")
    return _read(spark, folder, stage_df.schema)


def _read(spark: SparkSession, folder: Location, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(literal_path(f"{folder.uri}/rows"))
