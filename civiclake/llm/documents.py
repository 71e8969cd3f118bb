"""Shared helpers for reading documents and attaching operator results to them.

A document is a row with `doc_id` (bigint) and `text`. Every document operator returns each input row exactly once,
with its original columns plus the operator's output columns. Output columns replace input columns of the same name.
Rows are keyed by both id and text, so null and duplicate ids are safe.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from civiclake.llm.arrays import (
    bounded_slices,
    binary_buffers,
    lengths_to_offsets,
    is_run_start,
)

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"

# Bytes of text a task processes at a time. This bounds memory usage and keeps arrays in the CPU cache.
SLICE_BYTES = 1 << 18

Kernel = Callable[..., Sequence]


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text` as bytes."""
    return documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        text_bytes().alias("text"),
    )


def join_on_doc_key(
    documents: DataFrame,
    results: DataFrame,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join the non-key columns of `results`, which must be unique on `DOC_KEY` and `also_on`, to the documents.

    The join keys use null-safe equality, which also keeps the join eligible for Spark's skew join optimization.
    """
    result_columns = [
        name for name in results.columns if name not in (*DOC_KEY, *also_on)
    ]
    hash_column = temp_column_name()
    hashed = documents.drop(*result_columns).withColumn(hash_column, xxhash64("text"))
    join_condition = col(hash_column).eqNullSafe(col("found.text_hash"))
    for name in (*also_on, "doc_id"):
        join_condition = (
            col(f"document.`{name}`").eqNullSafe(col(f"found.`{name}`"))
            & join_condition
        )
    joined = hashed.alias("document").join(results.alias("found"), join_condition, how)
    return joined.select(
        "document.*", *(f"found.{name}" for name in result_columns)
    ).drop(hash_column)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def bounded_sample(df: DataFrame, key: str, limit: int, total_rows: int) -> DataFrame:
    """Return a deterministic random sample of at most `limit` rows. Rows are prefiltered by hash before sorting."""
    key_hash = xxhash64(key)
    return (
        df.where(pmod(key_hash, lit(max(total_rows, 1))) < 2 * limit)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of `text`. A longer text gets its own slice."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _slices(batch["text"]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, content_column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` without splitting any group. Groups share a batch up to `max_bytes` of content."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(is_run_start(batch[key].to_numpy()))
        for group_slice in bounded_slices(
            binary_buffers(batch[content_column])[1][group_starts], max_bytes
        ):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def with_kernel_columns(
    df: DataFrame, schema: str, kernel_factory: Callable[[], Kernel], *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`, computed by an Arrow UDF without a shuffle. Only `inputs` are sent to Python.

    Each task calls `kernel_factory` once. The kernel takes slices of the inputs as Arrow arrays and returns one
    sequence per output column. The first input, a binary or list column, determines the number of rows per slice.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in _slices(columns[0]):
                results = kernel(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark from re-evaluating it for a filter.
    kernel_udf = arrow_udf(apply_kernel, output_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_column = temp_column_name()
    computed = df.withColumn(result_column, kernel_udf(input_struct)).drop(
        *output_schema.names
    )
    return computed.select("*", f"{result_column}.*").drop(result_column)


def _slices(column: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return bounded_slices(
        lengths_to_offsets(length_fn(column).fill_null(0).to_numpy()), SLICE_BYTES
    )
