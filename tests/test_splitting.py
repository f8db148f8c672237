import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger.operators import splitting
from lotledger.operators.classifiers import balanced_class_weights
from lotledger.operators.splitting import split_by_class
from lotledger.plans.fraud.preparation import class_weights, stratified_split
from lotledger.sources.stored import VersionedFolder
from tests.helpers import add_file, assert_same_rows, read_rows, collect_sorted_rows


def make_labelled_df(spark, num_rows):
    return spark.range(num_rows).withColumn(
        "label", (F.col("id") % 10 == 0).cast("int")
    )


def held_out(split_df):
    return collect_sorted_rows(split_df.filter("split = 'test'"), "id")


def reference_quotas(sizes):
    total = sum(sizes.values())
    test_size = (total + 4) // 5
    quotas = {label: test_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def write_payments(data_dir, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    rows = [
        {"id": payment_id, "class": label} for payment_id, label in enumerate(labels)
    ]
    return add_file(data_dir, "card_transactions", rows)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({0: 90, 1: 10}, [(0, 72, 18, 5 / 9, 1.0), (1, 8, 2, 5.0, 9.0)]),
        ({1: 1, 0: 1}, [(0, 0, 1, None, 1.0), (1, 1, 0, 1.0, 0.0)]),
        ({0: 15}, [(0, 12, 3, 1.0, 1.0)]),
    ],
)
def test_class_quotas_and_weights_match_known_values(spark, tmp_path, sizes, expected):
    assert_same_rows(
        class_weights(spark, write_payments(tmp_path, sizes)).collect(), expected
    )
    assert balanced_class_weights({0: 72, 1: 8, 2: 0}) == pytest.approx(
        {0: 5 / 9, 1: 5}
    )


def test_quotas_match_reference_for_thousands_of_classes(spark, tmp_path, no_broadcast):
    sizes = {label: 1 + label * label % 13 for label in range(-1000, 4000)} | {
        7: 70_000
    }
    data_dir = write_payments(tmp_path, sizes)
    quotas = reference_quotas(sizes)
    assert (
        dict(collect_sorted_rows(class_weights(spark, data_dir), "class", "test_rows"))
        == quotas
    )
    by_class = stratified_split(spark, data_dir).groupBy("class")
    assert dict(by_class.agg(F.count_if(F.col("split") == "test")).collect()) == quotas


@pytest.mark.parametrize("bits_per_pass", [4, splitting.BITS_PER_PASS])
def test_split_matches_per_class_hash_ranking(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(splitting, "BITS_PER_PASS", bits_per_pass)
    df = make_labelled_df(spark, 20_000)
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(42), "id"), 4)
    class_window = Window.partitionBy("label").orderBy(key_hash)
    ranked_df = df.withColumn(
        "split", F.when(F.ntile(5).over(class_window) == 1, "test")
    )
    assert held_out(split_by_class(df, "label", ["id"])) == held_out(ranked_df)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, 1000)
    test_ids = held_out(split_by_class(df, "label", ["id"]))
    assert test_ids == held_out(
        split_by_class(df.repartition(7, "id"), "label", ["id"])
    )
    assert test_ids != held_out(split_by_class(df, "label", ["id"], seed=1))
    assert sum(row_id for (row_id,) in test_ids) / len(test_ids) == pytest.approx(
        500, abs=60
    )


@pytest.mark.parametrize("size", [0, 1, 2])
def test_split_handles_empty_and_tiny_inputs(spark, size):
    split_df = split_by_class(make_labelled_df(spark, size), "label", ["id"])
    assert (split_df.count(), len(held_out(split_df))) == (size, math.ceil(size / 5))


def test_split_rejects_null_labels_and_duplicate_keys(spark):
    df = make_labelled_df(spark, 5000)
    with pytest.raises(ValueError, match="must be filled"):
        split_by_class(df.replace(1, None, "label"), "label", ["id"])
    with pytest.raises(ValueError, match="must identify"):
        split_by_class(df.withColumn("id", F.lit(1)), "label", ["id"])


def test_stored_splits_are_disjoint_complete_and_correctly_sized(
    spark, data_dir, output_dir
):
    split_df = stratified_split(spark, data_dir, output_dir)
    quotas_df = class_weights(spark, data_dir).filter("test_rows > 0")
    test_counts_df = split_df.filter("split = 'test'").groupBy("class").count()
    assert collect_sorted_rows(test_counts_df) == collect_sorted_rows(
        quotas_df, "class", "test_rows"
    )
    path = VersionedFolder(spark, f"{output_dir}/split_transactions").latest()
    train_df, test_df = (
        spark.read.parquet(f"{path}/split={split}") for split in ("train", "test")
    )
    all_ids = sorted((row["id"],) for row in read_rows(data_dir, "card_transactions"))
    assert (
        collect_sorted_rows(train_df.union(test_df), "id") == all_ids
        and len(test_df.columns) == 31
    )
