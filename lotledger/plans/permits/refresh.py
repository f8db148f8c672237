"""End-to-end permit refresh: load staging and the warehouse, then write reports and control totals.

Every stage labels its output with a fingerprint of the export and is skipped if the output already
has that label. An interrupted run therefore resumes where it left off, and a new export is
processed in full.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.plans import job
from lotledger.plans.permits.cleaning import clean_export, read_export
from lotledger.plans.permits.export import EXPORT_TABLE, STAGING_TABLE
from lotledger.plans.permits.reports import export_monthly_counts, write_star_reports
from lotledger.plans.permits.star import FACTS, with_reject_reason
from lotledger.plans.permits.warehouse import (
    NAMESPACE,
    load_warehouse,
    read_star,
    rejected_permits,
    register_in_catalog,
)
from lotledger.session import run_concurrently
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.inputs import fingerprint_table
from lotledger.sources.stored import StoredTable

log = logging.getLogger(__name__)


def control_totals(**stages: DataFrame) -> DataFrame:
    """Compute the row count and unit totals of each stage, for reconciliation between stages."""
    totals = (
        df.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("new_units_permitted")).alias("new_units"),
            F.zeroifnull(F.sum("demolished_units_permitted")).alias("demolished_units"),
        )
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, totals)


@job
def permit_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Refresh staging, the warehouse, the rejects and all five reports from the export.

    Returns the control totals, in which facts and rejects add up to staging. If a failed check
    blocks publishing, ``withheld_warehouse`` reports why, and the reports and totals describe the
    unpublished draft.
    """
    folder = resolve_output_folder(spark, output_dir)
    export_df = read_export(spark, data_dir)
    label = fingerprint_table(spark, data_dir, EXPORT_TABLE)

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(spark, f"{folder}/{name}")
        if table.is_at(label):
            log.info("%s is already up to date with this export", name)
        else:
            table.replace(compute(), label)
        return table.read()

    staged_df = run_stage(STAGING_TABLE, partial(clean_export, export_df))
    load, rejects_df, _ = run_concurrently(
        spark,
        partial(
            load_warehouse, spark, folder, label, partial(with_reject_reason, staged_df)
        ),
        partial(run_stage, "rejected_permits", partial(rejected_permits, staged_df)),
        partial(export_monthly_counts, staged_df, folder, label),
    )
    register_in_catalog(spark, load, namespace)
    star = read_star(spark, load.path)
    write_star_reports(star, folder, label)
    stages = {
        "raw": export_df,
        "staging": staged_df,
        "facts": star[FACTS],
        "rejects": rejects_df,
    }
    return run_stage("control_totals", partial(control_totals, **stages))
