"""The document topic's wire format: a key of domain and file name, and a JSON object of four strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from lotline.functions.json_text import (
    as_text,
    may_be_rounded,
    get_member,
    with_json_object,
    with_typed_members,
)
from lotline.operators.ordered import last_per_group
from lotline.schemas import DOCUMENT

# Sorting by these columns orders a file's versions from oldest to newest.
VERSION_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
REQUIRED_FIELDS = ("domain", "filename", "content")


def message_key() -> Column:
    """Build the message key. Never deduplicate by it: files in different folders of the same name can share a key."""
    return concat("domain", lit("_"), "filename").cast("binary")


def encode_messages(documents: DataFrame) -> DataFrame:
    """Serialize each document to ``msg_key`` and ``msg_value``, in UTF-8 with non-ASCII text unescaped."""
    value = to_json(struct(*DOCUMENT), {"ignoreNullFields": "false"})
    return documents.select(
        message_key().alias("msg_key"), value.cast("binary").alias("msg_value")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the four document fields and a validation failure ``reason``, which is null for valid messages.

    Field names are case-sensitive, and non-string values are returned as JSON text. In the rare case that such a
    value may contain a decimal, the message is parsed again to preserve the exact digits.
    """
    reason = when(isnull("msg_value"), "no_value").when(
        isnull("_document"), "malformed"
    )
    for name in REQUIRED_FIELDS:
        reason = reason.when(isnull(f"_document.{name}"), f"no_{name}")
    text = col("msg_value").cast("string")
    fast_fields = {name: col(f"_document.{name}") for name in DOCUMENT}
    parsed = with_json_object(messages, "_document", text, DOCUMENT)
    parsed = with_typed_members(
        parsed,
        "_exact",
        when(greatest(*map(may_be_rounded, fast_fields.values())), text),
    )
    fields = {
        name: coalesce(as_text(get_member(col("_exact"), name)), fast_fields[name])
        for name in DOCUMENT
    }
    return parsed.withColumns({**fields, "reason": reason}).drop("_document", "_exact")


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`decode_messages`. Empty strings and a missing ``file_path`` are allowed."""
    return decoded.where(isnull("reason")).drop("reason")


def decode_valid_documents(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their decoded document fields added as columns."""
    return filter_valid_messages(decode_messages(messages))


def decode_file_versions(messages: DataFrame) -> DataFrame:
    """Return the valid documents that have a non-null ``file_path``."""
    return decode_valid_documents(messages).where(isnotnull("file_path"))


def newest_versions(versions: DataFrame) -> DataFrame:
    return last_per_group(versions, ["file_path"], VERSION_ORDER)
