"""Schemas shared between jobs, defined as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

FILE = {"file_path": "string", "content": "binary"}
MESSAGE = {
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_timestamp": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
}
DOCUMENT = {
    "domain": "string",
    "filename": "string",
    "content": "string",
    "file_path": "string",
}
STORED_DOCUMENT = {
    **DOCUMENT,
    "kafka_timestamp": "timestamp",
    "processed_at": "timestamp",
}

CRAWL_RUN = {
    "run_id": "bigint",
    "region_code": "int",
    "category_code": "int",
    "page_start": "int",
    "page_end": "int",
    "page_size": "int",
    "started_at": "timestamp",
}
_RESPONSE = {"status": "int", "body": "string", "fetched_at": "timestamp"}
LISTING_PAGE = {"run_id": "bigint", "page": "int", **_RESPONSE}
DETAIL_RESPONSE = {"list_id": "string", "run_id": "bigint", **_RESPONSE}
KNOWN_ID = {"list_id": "string"}
RAW_AD = {"list_id": "string", "raw_json": "string"}

METADATA = {"location": "string", "price": "double", "area": "bigint"}
CHUNK = {
    "doc_path": "string",
    "chunk_id": "int",
    "chunk_text": "string",
    "source": "string",
    **METADATA,
    "embedding": "array<float>",
}
QUESTION_BASE = {
    "question_id": "bigint",
    "question": "string",
    "q_location": "string",
    "max_price": "double",
}
QUESTION = {**QUESTION_BASE, "embedding": "array<float>"}
LOGGED_QUESTION = {**QUESTION_BASE, "asked_at": "timestamp"}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(null as array<struct<{to_ddl(schema)}>>))")
        .limit(0)
    )
