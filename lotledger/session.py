"""Spark session setup and utilities."""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance and housekeeping settings only. Results don't depend on them or on the time zone.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile methods over 8000 bytes, which whole-stage codegen exceeds on wide
    # tables. With this limit Spark emits smaller methods, and those stages run about twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("lotledger").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so small jobs use the capacity large ones leave idle.

    Returns their results in order. The steps inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so they ship with the tasks that call them.

    Executors then need Python, NumPy and PyArrow, but no installed copy of this package.
    """
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
