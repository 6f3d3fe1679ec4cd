"""Publish to the document topic and audit its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from lotline.jobs.publish import publish_ads, publish_tree
from lotline.operators import corpus, document_stats, messages, topic_audit
from lotline.plans.inputs import ADS_DOMAIN, load_listing_tree, load_topic_messages
from lotline.schemas import DOCUMENT
from lotline.sources.scratch import scratch_folder
from lotline.sources.tables import read_table, repartition_small_scan
from lotline.sources.topics import FolderTopic


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    decoded = messages.decode_messages(topic.read(spark))
    return decoded.select(
        "file_path", col("msg_key").cast("string"), "domain", "filename", "content"
    )


def publish_text_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed message per readable text file, then read the messages back from the topic."""
    topic = FolderTopic(f"{scratch_folder(spark, 'publish')}/topic")
    publish_tree(spark, load_listing_tree(spark, data_dir), topic)
    return _read_published_messages(spark, topic)


def publish_raw_ads(
    spark: SparkSession, data_dir: str, domain: str = ADS_DOMAIN
) -> DataFrame:
    """Publish each stored ad's title and description, then read the messages back from the topic."""
    topic = FolderTopic(f"{scratch_folder(spark, 'publish')}/topic")
    publish_ads(
        repartition_small_scan(read_table(spark, data_dir, "raw_ads")), domain, topic
    )
    return _read_published_messages(spark, topic)


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text files found, queued and skipped per domain."""
    return corpus.publish_counts(
        corpus.parse_documents(load_listing_tree(spark, data_dir))
    )


def reconcile_tree_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current version of each file was published to the topic."""
    documents = corpus.parse_documents(load_listing_tree(spark, data_dir))
    return topic_audit.reconcile(documents, load_topic_messages(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record against the document schema and flag whether it is valid."""
    return messages.decode_messages(load_topic_messages(spark, data_dir)).select(
        "msg_partition",
        "msg_offset",
        col("msg_timestamp").alias("kafka_timestamp"),
        *DOCUMENT,
        isnull("reason").alias("is_valid"),
    )


def rank_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by valid document count and include document size statistics."""
    documents = messages.decode_valid_documents(load_topic_messages(spark, data_dir))
    return document_stats.rank_domains(document_stats.size_stats(documents, "domain"))


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three documents per domain, for spot-checking each source."""
    return document_stats.get_earliest_documents_per_domain(
        messages.decode_valid_documents(load_topic_messages(spark, data_dir))
    )


def approx_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct file count and size distribution per domain."""
    return document_stats.approximate_domain_profile(
        messages.decode_valid_documents(load_topic_messages(spark, data_dir))
    )


def message_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys shared by multiple files."""
    return topic_audit.find_key_collisions(load_topic_messages(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which ingestion skips silently."""
    return topic_audit.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, hot keys and out-of-order messages per partition."""
    return topic_audit.compute_partition_health(
        read_table(spark, data_dir, "topic_messages")
    )
