"""Repartitioning for inputs with too few file splits to use every core."""

from pyspark.sql import DataFrame


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the input files are too few and too small to give each core a split."""
    parallelism = get_parallelism(df)
    split_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    if len(df._jdf.inputFiles()) >= parallelism:
        return False
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    scan_sizes = (
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
    return sum(scan_sizes) < parallelism * split_bytes or not df.inputFiles()


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition input with few splits for costly per-row work. Large inputs aren't shuffled."""
    return df.repartition(get_parallelism(df)) if has_few_splits(df) else df
