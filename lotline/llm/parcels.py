"""Batching helpers for shuffling large numbers of small records.

Each task packs its records for one partition (``part``) into a single row, with one binary value per field. After the
shuffle, records are grouped by key into *bundles*, so a hot key is joined once per bundle rather than once per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    owners,
    pack_binary,
    mix64,
    unpack_binary,
)

Records = dict[str, np.ndarray]

_RECORDS_PER_BATCH = 1 << 19
# A key is hot if it has more than _FEW records and accounts for more than 1 / _HOT_SHARE of the batch.
_FEW, _HOT_SHARE = 8, 2048
# Keys with more records than this are split into several bundles, which bounds row size for large duplicate groups.
_RECORDS_PER_BUNDLE = 256


def schema(fields: Iterable[str]) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in fields)])


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Concatenate small batches so that packed rows hold enough records even when there are many partitions."""

    def flush() -> Records:
        table = pa.Table.from_batches(pending)
        pending.clear()
        return {name: table[name].to_numpy() for name in table.column_names}

    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        if (count := count + len(batch)) >= _RECORDS_PER_BATCH:
            count = 0
            yield flush()
    if count:
        yield flush()


def pack(part: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    part = part.astype(np.min_scalar_type(part.max(initial=0)))
    order = np.argsort(part, kind="stable")
    counts = np.bincount(part)
    part_ids = np.flatnonzero(counts).astype(np.int32)
    offsets = counts_to_offsets(counts[part_ids])
    return pa.record_batch(
        {"part": part_ids}
        | {name: pack_binary(values[order], offsets) for name, values in fields.items()}
    )


def unpack(packed: pa.Table, dtypes: Mapping[str, type]) -> Records:
    return {
        name: unpack_binary(packed[name], dtype)[0] for name, dtype in dtypes.items()
    }


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the offsets of each group of equal keys in that order."""
    order = np.argsort(keys)
    return order, np.concatenate(
        [[0], np.flatnonzero(np.diff(keys[order])) + 1, [len(keys)]]
    )


def partition_by_key(
    batches: Iterable[pa.RecordBatch], key: str, parts: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition records by ``key``, spreading hot keys across partitions to avoid skew.

    One record of each hot key still goes to the key's own partition, to carry the ``is_hot`` flag there. The rest are
    spread in bundle-sized chunks, so that bundles stay well filled even when there are many partitions.
    """
    for records in coalesce_batches(batches):
        order, offsets = _group_by_key(records[key])
        is_hot = np.empty(len(order), bool)
        part = np.empty(len(order), np.int64)
        is_hot[order] = (np.diff(offsets) > max(_FEW, len(order) // _HOT_SHARE))[
            owners(offsets)
        ]
        first_part = mix64(records["doc_id"][:1].view(np.uint64)).view(np.int64) % parts
        part[order] = first_part + np.arange(len(order)) // _RECORDS_PER_BUNDLE
        part[order[offsets[:-1]]] = records[key][order[offsets[:-1]]]
        yield pack(
            np.where(is_hot, part, records[key]) % parts, is_hot=is_hot, **records
        )


def bundle_schema(record_schema: pa.Schema, key: str) -> pa.Schema:
    record_type = pa.struct([field for field in record_schema if field.name != key])
    occurrence_fields = {
        "source_id": pa.int64(),
        "source_place": pa.int32(),
        "latest": pa.int64(),
    }
    return pa.schema(
        {key: pa.int64(), **occurrence_fields, "records": pa.list_(record_type)}
    )


def bundle_shared_keys(
    part: pa.Table, key: str, position_col: str, record_schema: pa.Schema
) -> pa.Table:
    """Bundle the ``records`` of each key shared by several documents, with its first occurrence and ``latest`` doc ID.

    Hot keys span partitions, so their first and latest occurrences only reflect this partition. The key column is
    populated for hot keys and null otherwise.
    """
    records = unpack(
        part,
        {field.name: field.type.to_pandas_dtype() for field in record_schema}
        | {"is_hot": bool},
    )
    order, offsets = _group_by_key(keys := records.pop(key))
    group = owners(offsets)
    doc_id = records["doc_id"][order]
    positions = records[position_col][order]

    def reduce_by_key(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, offsets[:-1])

    is_hot = reduce_by_key(np.logical_or, records.pop("is_hot")[order])
    source_id = reduce_by_key(np.minimum, doc_id)
    latest_id = reduce_by_key(np.maximum, doc_id)
    source_position = reduce_by_key(
        np.minimum, np.where(doc_id == source_id[group], positions, positions.max())
    )
    selected = np.flatnonzero((is_hot | (source_id < latest_id))[group])
    bundle_starts = np.flatnonzero(
        (selected - offsets[group[selected]]) % _RECORDS_PER_BUNDLE == 0
    )
    bundle_group = group[selected[bundle_starts]]
    hot_key = pa.array(keys[order[offsets[bundle_group]]], mask=~is_hot[bundle_group])
    record_structs = pa.StructArray.from_arrays(
        [values[order[selected]] for values in records.values()], list(records)
    )
    occurrence_columns = (
        source_id[bundle_group],
        source_position[bundle_group],
        latest_id[bundle_group],
    )
    columns = [
        hot_key,
        *occurrence_columns,
        to_list_array(record_structs, np.append(bundle_starts, len(selected))),
    ]
    return pa.table(columns, schema=bundle_schema(record_schema, key))
