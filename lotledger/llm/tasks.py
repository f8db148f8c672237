"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.functions.text import quoted
from lotledger.llm.arrays import slice_by_size, find_run_starts
from lotledger.operators.partitions import repartition_if_few_splits

# Bytes of text a task processes at once. Its intermediate arrays are tens of times larger.
SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of tiny texts are also bounded.
ROW_BYTES = 256

Built = TypeVar("Built")


def text_of(name: str) -> Column:
    """Cast a column to string, even an untyped all-null one. Invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.col(quoted(name)).cast("string"))


def id_as_bigint(name: str) -> Column:
    """Cast an integer id column of any width to ``bigint``."""
    return F.col(quoted(name)).cast("bigint")


def parse_column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``limit`` bytes or list items in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def resolve_passthrough_columns(
    df: DataFrame, keep: Sequence[str], added_schema: str
) -> tuple[list[Column], StructType]:
    """Return the ``keep`` columns not replaced by ``added_schema``, and the combined schema."""
    added_fields = StructType.fromDDL(added_schema)
    names = [name for name in keep if name.lower() not in added_fields.names]
    columns = [F.col(quoted(name)) for name in names]
    return columns, StructType([*df.select(columns).schema, *added_fields])


def map_column(
    df: DataFrame,
    column: Column,
    keep: Sequence[str],
    added_schema: str,
    compute: Callable[[pa.Array], Sequence],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to batches of ``column`` and append its output to the ``keep`` columns."""
    passthrough_cols, schema = resolve_passthrough_columns(df, keep, added_schema)
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, limit):
            yield pa.record_batch([*batch.columns[1:], *compute(batch[0])], names)

    return repartition_if_few_splits(
        rename_by_position(df.select(column, *passthrough_cols))
    ).mapInArrow(process_partition, schema)


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1`` and so on to avoid collisions with caller-supplied names."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to each group of rows. Keys must be integers and group sizes bounded.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in one batch.
    """
    names = parse_column_names(schema)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            starts = np.unique(
                np.concatenate([find_run_starts(column) for column in key_columns])
            )
            for start, stop in pairwise([*starts.tolist(), len(batch)]):
                yield tuple(column[start] for column in key_columns), batch[start:stop]

    def concat_results(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            results.append(compute(pa.concat_batches([chunk for _, chunk in group])))
            if len(results) == 100:
                yield concat_results(results)
                results = []
        if results:
            yield concat_results(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *inputs
) -> Callable[[], Built]:
    """Return a task-side getter that computes ``factory(*inputs)`` once per Python worker.

    The inputs are broadcast, so they must have a fixed size, like a model or a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_create


class StringMemoizer:
    """Memoizes an expensive function so that each distinct string is computed once.

    Results are cached up to ``capacity`` bytes. When the cache is full, the newer half is evicted,
    since the older half holds the frequent strings. Eviction affects only performance.
    """

    def __init__(self, compute: Callable[[list], pa.Array], capacity: int = 48 * 2**20):
        self.compute, self.capacity = compute, capacity
        self.known = pa.array([], pa.string())
        self.results = compute([])

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self.known.nbytes + self.results.nbytes > self.capacity:
            half = len(self.known) // 2
            self.known, self.results = self.known[:half], self.results[:half]
        encoded = strings.dictionary_encode()
        # Build the hash table on the small input batch and probe it with the much larger cache.
        matches = pc.index_in(self.known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            new_strings = encoded.dictionary.take(cache_misses)
            results = self.compute(new_strings.to_numpy(zero_copy_only=False).tolist())
            cache_indices[cache_misses] = len(self.known) + np.arange(len(new_strings))
            self.results = pa.concat_arrays([self.results, results])
            self.known = pa.concat_arrays([self.known, new_strings])
        return self.results.take(cache_indices).take(encoded.indices)
