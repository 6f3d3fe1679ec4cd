"""Input tables in a data directory: one Parquet file or directory per table, read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline import schemas
from lotline.sources.filesystem import Location

INPUT_TABLES = {
    "text_files": schemas.FILE,
    "topic_messages": schemas.MESSAGE,
    "stored_documents": schemas.STORED_DOCUMENT,
    "crawl_runs": schemas.CRAWL_RUN,
    "listing_pages": schemas.LISTING_PAGE,
    "detail_responses": schemas.DETAIL_RESPONSE,
    "known_ids": schemas.KNOWN_ID,
    "raw_ads": schemas.RAW_AD,
    "indexed_chunks": schemas.CHUNK,
    "questions": schemas.QUESTION,
    "question_log": schemas.LOGGED_QUESTION,
}

# A micro-batch contains few files, so streaming inputs use small row groups that can be split across tasks.
SMALL_ROW_GROUPS = {"parquet.block.size": str(2 << 20)}
_TASKS_PER_SPLIT = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Stream Parquet data recursively from a directory, or from a single file."""
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "recursiveFileLookup", True
    )
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Large inputs are returned without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, _TASKS_PER_SPLIT * splits))
        if 0 < 2 * splits <= cores
        else df
    )
