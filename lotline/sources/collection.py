"""A named vector collection: chunks with their embeddings, saved together with the encoder's name and vector size."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from lotline import schemas
from lotline.models.encoders import VectorSpace
from lotline.operators.messages import VERSION_ORDER, newest_versions
from lotline.sources.snapshots import Snapshot, Table

CHUNKS = Table("chunks", {**schemas.CHUNK, "revision": "bigint"}, fetch_by="doc_path")
# Tombstones for replaced or deleted documents. Chunks with a revision before ``replaced_in`` are stale.
REPLACED_DOCUMENTS = Table(
    "replaced_documents",
    {"doc_path": "string", "replaced_in": "bigint"},
    combine=lambda df: df.groupBy("doc_path").agg(
        F.max("replaced_in").alias("replaced_in")
    ),
)
# The source message and content digest of each indexed document.
INDEXED_VERSIONS = Table(
    "indexed_versions",
    {
        "file_path": "string",
        "digest": "binary",
        **{name: schemas.MESSAGE[name] for name in VERSION_ORDER},
    },
    combine=newest_versions,
    bucket_by="xxhash64(file_path)",
)


class MissingCollectionError(LookupError):
    """Raised when no committed collection exists with the given name."""


class EncoderMismatchError(ValueError):
    """Raised when an encoder differs from the collection's, so their vectors cannot be compared."""


@dataclass(frozen=True)
class CollectionSnapshot:
    """A point-in-time view of a collection's chunks, unaffected by later rebuilds."""

    chunks: DataFrame
    space: VectorSpace
    version: int = 0


@dataclass(frozen=True)
class Collection:
    folder: str
    name: str = "listings"

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def open(
        self, spark: SparkSession, query_space: VectorSpace | None = None
    ) -> CollectionSnapshot:
        """Open the latest committed version, validating its vector space against ``query_space`` if given."""
        snapshot = Snapshot.latest(spark, self.path)
        if (space := get_vector_space(snapshot)) is None:
            raise MissingCollectionError(
                f"There is no collection '{self.name}' in {self.folder}"
            )
        if query_space:
            validate_vector_space(snapshot, query_space)
        return CollectionSnapshot(
            _filter_current_chunks(snapshot.read(CHUNKS), snapshot).drop("revision"),
            space,
            snapshot.number,
        )

    def stage(self, chunks: DataFrame, space: VectorSpace) -> Snapshot:
        """Stage a full new version alongside the current one. Readers see it only after it is committed."""
        empty_snapshot = Snapshot.latest(chunks.sparkSession, self.path).emptied()
        return with_vector_space(empty_snapshot, space).append(
            CHUNKS, chunks.withColumn("revision", lit(0))
        )

    def save(self, chunks: DataFrame, space: VectorSpace) -> None:
        self.stage(chunks, space).commit()

    def adopt(self, spark: SparkSession, chunks_path: str, space: VectorSpace) -> None:
        """Register an existing Parquet table of chunks as the collection without copying the data."""
        with_vector_space(Snapshot.latest(spark, self.path).emptied(), space).link(
            CHUNKS, chunks_path
        ).commit()


def get_vector_space(snapshot: Snapshot) -> VectorSpace | None:
    encoder_metadata = snapshot.properties.get("encoder")
    return VectorSpace(**encoder_metadata) if encoder_metadata else None


def with_vector_space(snapshot: Snapshot, space: VectorSpace) -> Snapshot:
    return snapshot.with_properties(encoder=asdict(space))


def validate_vector_space(snapshot: Snapshot, space: VectorSpace) -> None:
    if get_vector_space(snapshot) not in (None, space):
        raise EncoderMismatchError(
            f"{snapshot.root} holds vectors of {get_vector_space(snapshot)}, not of {space}"
        )


def with_replaced_documents(
    snapshot: Snapshot, paths: DataFrame, chunks: DataFrame
) -> Snapshot:
    """Upsert documents by ``doc_path``, replacing all of their earlier chunks. Other documents are unchanged."""
    revision = lit(snapshot.number + 1)
    additions = {CHUNKS: chunks.withColumn("revision", revision)}
    if snapshot.parts_of(CHUNKS):
        additions[REPLACED_DOCUMENTS] = paths.withColumn("replaced_in", revision)
    snapshot = snapshot.append_all(additions).fold(REPLACED_DOCUMENTS)
    return snapshot.fold(CHUNKS, lambda df: _filter_current_chunks(df, snapshot))


def without_documents(snapshot: Snapshot, paths: DataFrame) -> Snapshot:
    """Soft-delete all chunks for the given ``file_path`` values, which must be distinct.

    Version records are kept with an empty digest, so a late message cannot restore a document but any newer one does.
    """
    versions = snapshot.read(INDEXED_VERSIONS).join(
        paths.withColumn("blank", lit(b"")), "file_path", "left"
    )
    tombstones = paths.select(
        col("file_path").alias("doc_path"),
        lit(snapshot.number + 1).alias("replaced_in"),
    )
    snapshot = snapshot.rewrite(
        INDEXED_VERSIONS, versions.withColumn("digest", coalesce("blank", "digest"))
    )
    return snapshot.append(REPLACED_DOCUMENTS, tombstones).fold(REPLACED_DOCUMENTS)


def _filter_current_chunks(chunks: DataFrame, snapshot: Snapshot) -> DataFrame:
    tombstones = snapshot.read(REPLACED_DOCUMENTS).withColumnRenamed(
        "doc_path", "replaced_path"
    )
    is_stale = (col("doc_path") == col("replaced_path")) & (
        zeroifnull("revision") < col("replaced_in")
    )
    return chunks.join(tombstones, is_stale, "left_anti")
