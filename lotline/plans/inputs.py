"""Load the tables in a data directory as job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.models.encoders import VectorSpace
from lotline.sources.collection import Collection, CollectionSnapshot
from lotline.sources.crawl_state import init_crawl_state_from_parquet
from lotline.sources.file_tree import TableTree
from lotline.sources.scratch import scratch_folder
from lotline.sources.tables import read_table, repartition_small_scan, table_path

# The source directory name for ``text_files``, and the model that produced the tables' ``embedding`` columns.
TREE_ROOT_NAME = "3"
INPUT_VECTOR_SPACE = VectorSpace("listing-embeddings", 64)
# The domain under which crawled ads are published.
ADS_DOMAIN = "listings.example"


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def init_crawl_state(spark: SparkSession, data_dir: str) -> str:
    """Create a state directory seeded with ``known_ids`` and ``raw_ads`` and return its path."""
    state_dir = scratch_folder(spark, "crawl-state")
    init_crawl_state_from_parquet(
        spark,
        state_dir,
        table_path(data_dir, "known_ids"),
        table_path(data_dir, "raw_ads"),
    )
    return state_dir


def load_listing_tree(spark: SparkSession, data_dir: str) -> TableTree:
    return TableTree(read_table(spark, data_dir, "text_files"), TREE_ROOT_NAME)


def load_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "topic_messages"))


def load_input_chunks(spark: SparkSession, data_dir: str) -> CollectionSnapshot:
    return CollectionSnapshot(
        read_table(spark, data_dir, "indexed_chunks"), INPUT_VECTOR_SPACE
    )


def create_scratch_collection(spark: SparkSession) -> Collection:
    return Collection(scratch_folder(spark, "collections"))


def load_input_collection(spark: SparkSession, data_dir: str) -> Collection:
    """Register ``indexed_chunks`` as a named collection without copying the data."""
    collection = create_scratch_collection(spark)
    collection.adopt(spark, table_path(data_dir, "indexed_chunks"), INPUT_VECTOR_SPACE)
    return collection
