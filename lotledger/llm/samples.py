"""Size-limited stratified sampling of labelled documents for training classifiers."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotledger.session import create_local_df


def sample_by_label(
    docs: DataFrame, max_docs: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample distinct, untruncated texts per label, as ``(label, text)`` in seeded hash order.

    ``max_docs`` and ``max_bytes`` are split evenly across labels. Texts that would exceed their
    label's budget are skipped. Sampling is based on content, independent of ids and partitioning.
    """
    sample_hash = F.xxhash64(F.lit(seed), "label", "text")
    text_bytes = F.octet_length("text")
    hashed_df = docs.select(
        "label", sample_hash.alias("draw"), text_bytes.alias("size"), "text"
    ).filter("size > 0")
    candidates = sample_by_lowest_hash(hashed_df.drop("text"), max_docs)
    bytes_per_label = max_bytes // max(len({row.label for row in candidates}), 1)
    used_bytes, selected_hashes = Counter(), []
    for row in candidates:
        if used_bytes[row.label] + row.size <= bytes_per_label:
            used_bytes[row.label] += row.size
            selected_hashes.append([row.draw])
    selected_df = F.broadcast(
        create_local_df(docs.sparkSession, selected_hashes, "draw bigint")
    )
    sample = hashed_df.join(selected_df, "draw", "left_semi").distinct().toArrow()
    return sample.sort_by("draw").select(["label", "text"]).combine_chunks()


def sample_by_lowest_hash(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` distinct rows by lowest ``draw``, with equal quotas per ``label``.

    ``draw`` is a 64-bit hash, so each label's distinct count determines a hash threshold. Tasks use
    it to filter out the other rows before any shuffle.
    """
    label_counts = (
        df.groupBy("label")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_rows + 1)
        .collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows can't hold every label")
    quota = max_rows // max(len(label_counts), 1)
    # Oversample to twice the quota plus a margin to absorb sampling variance and sketch error.
    thresholds = [
        (label, 2.0**64 * ((2 * quota + 50) / count - 0.5))
        for label, count in label_counts
    ]
    schema = f"label {dict(df.dtypes)['label']}, top double"
    joined_df = df.join(
        F.broadcast(create_local_df(df.sparkSession, thresholds, schema)), "label"
    )
    candidates_df = joined_df.filter("draw <= top").select(df.columns)
    seen_counts, sampled_rows = Counter(), []
    for row in sorted(candidates_df.distinct().collect(), key=lambda row: row.draw):
        seen_counts[row.label] += 1
        if seen_counts[row.label] <= quota:
            sampled_rows.append(row)
    return sampled_rows
