"""Test reports and audits on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotledger.cli import find_jobs
from lotledger.plans.fraud.transactions import FEATURES
from tests.helpers import (
    add_file,
    assert_same_rows,
    permit,
    collect_sorted_rows,
    update,
    uploads,
)
from tests.sheets import workbook

JOBS = find_jobs()
COMMERCIAL_ZONING = {
    "zoning_primary_zone": "NC1",
    "zoning_report_zone": "NC1",
    "zoning_class": "NC",
}
HILL = {"project_address": "2 Hill Rd", "neighborhood": "Hill"}


def units(new, demolished, net):
    names = ("new_units_permitted", "demolished_units_permitted", "net_units_permitted")
    return dict(zip(names, (new, demolished, net)))


def date_fields(applied, issued, final=None):
    return {"application_date": applied, "issued_date": issued, "final_date": final}


# The first five load into the fact table. The sixth is staged without an address, and the rest
# are dropped.
PERMITS = [
    permit(
        11, **units(2, 1, 1), **date_fields("2023-01-01", "2023-01-11", "2023-04-11")
    ),
    permit(
        12,
        **units(4, 0, 5),
        **date_fields("2023-01-01", "1/31/2023"),
        neighborhood="Zoo",
    ),
    permit(13, **units(7, 3, 4), **date_fields("soon", "2025-12-31 23:59:59"), **HILL),
    permit(
        14,
        **units(9, 0, 9),
        **date_fields(None, "2022-12-31"),
        **HILL,
        type_of_dwelling_unit="Flat",
    ),
    permit(
        15,
        **units(1, 6, -5),
        **HILL,
        **COMMERCIAL_ZONING,
        condo_parcel_or_plat_y_n="Yes",
    ),
    permit(16, **units(8, None, 8), project_address=None, condo_parcel_or_plat_y_n="Y"),
    permit(1, permit_number=11, year_issued=2023, quarter_issued=3, longitude=math.nan),
    permit(20, permit_number=11, issued_date="2011-12-31", zoning_category="Other"),
    permit(21, issued_date="2022-02-30", permit_stage="ISSUED"),
    permit(22, permit_number=None, issued_date=None),
]
UPDATES = [
    update(1, 11, project_address="1 MAIN ST"),
    update(2, 21, permit_stage="Done"),
] * 2
PRICES = [
    {
        "region": " HILL",
        "december_2022": 100.0,
        "january_2023": 110.0,
        "may_2025": 90.0,
    },
    {"region": "hill", "december_2022": 300.0, "may_2023": 490.0},
    {"region": " ", "december_2022": 1.0},
]
# All features except v1 and v2 are constant.
PAYMENTS = [
    dict.fromkeys(FEATURES, 0.0)
    | {"id": payment_id, "v1": v1, "v2": -v1, "class": label}
    for payment_id, (v1, label) in enumerate([(-3.0, 0), (-3.0, 0), (3.0, 0), (3.0, 1)])
]
FEED = [{"id": 7, "v1": 3.0}, {"id": 8, "v1": 15.0}, {"id": 8, "v1": 15.0}, {"id": 9}]


@pytest.fixture(scope="module")
def known_dir(tmp_path_factory, small_dir):
    folder = tmp_path_factory.mktemp("known")
    header = ",".join(["id", *(name.title() for name in FEATURES), "Class"])
    lines = [
        ",".join(str(row[name]) for name in ("id", *FEATURES, "class"))
        for row in PAYMENTS
    ]
    csv_files = [
        "\n".join([header.upper(), *lines[:2]]),
        "\n".join([header, header, *lines[2:]]),
    ]
    header_workbook = workbook(
        ["Condo Parcel or Plat (Y/N)", "Condo Parcel or Plat Y/N"]
    )
    add_file(folder, "permits_raw", PERMITS)
    add_file(folder, "permit_updates", UPDATES)
    add_file(folder, "permit_workbooks", uploads(header_workbook))
    add_file(folder, "transaction_files", uploads(*csv_files))
    add_file(folder, "card_feed", FEED)
    price_schema = pq.read_schema(f"{small_dir}/median_prices.parquet")
    pq.write_table(
        pa.Table.from_pylist(PRICES, price_schema), folder / "median_prices.parquet"
    )
    return add_file(folder, "card_transactions", PAYMENTS)


SORTED_REPORTS = {
    "commercial_development": [("hill", 7, 1), ("harbor", 6, 2)],
    "units_by_zoning_dwelling": [
        ("c", "townhouse", 13),
        ("c", "flat", 9),
        ("nc", "townhouse", 1),
    ],
    "demolitions_by_zoning": [("nc", 6, 1), ("c", 4, 22)],
}
NEW_YEAR = datetime(2023, 1, 1)
# Expected rows, keyed by job name with an optional "where" filter.
EXPECTED_RESULTS = {
    "profile_schema where column_name IN ('longitude', 'issued_date', 'v1')": [
        ("permits_raw", "longitude", "double", 0, 10, 60),
        ("permits_raw", "issued_date", "string", 9, 10, 60),
        ("card_transactions", "v1", "double", 4, 4, 31),
    ],
    "profile_dates where column_name = 'application_date'": [
        ("application_date", 7, 2, 1, *[NEW_YEAR] * 6)
    ],
    # Of the 60 columns, 17 have at least two values, so 43 have more than eight missing.
    "profile_nulls where missing_count BETWEEN 2 AND 8": [
        ("application_date", 8, 0.8, 44),
        ("condo_parcel_or_plat_y_n", 8, 0.8, 44),
        ("issued_date", 2, 0.2, 46),
    ],
    "key_uniqueness where column_name RLIKE 'objectid|^permit_|longitude'": [
        ("objectid", True, 10, 0, 1),
        ("permit_number", False, 8, 1, 3),
        ("permit_stage", False, 2, 1, 9),
        ("longitude", False, 1, 1, 10),
    ],
    "unit_mismatch_report": [
        (12, 12, 4, 0, 5, "arithmetic", 1),
        (16, 16, 8, None, 8, "missing", None),
    ],
    "cleaning_row_audit": [
        *((number, number, "kept", number) for number in range(11, 17)),
        (1, 11, "superseded", 11),
        (20, 11, "before_2012", 11),
        (21, 21, "bad_date", None),
        (22, None, "no_date", None),
    ],
    "redundant_column_check where objectid IN (1, 21)": [
        (1, "quarter_issued", "2"),
        (1, "quarter_and_year_issued", "2023_2"),
    ],
    "dim_dwelling_unit": [
        ("Townhouse", "TH", None),
        ("Flat", "TH", None),
        *[("Townhouse", "TH", "Y")] * 2,
    ],
    "fact_rejects": [(16, 16, "location", 8)],
    "check_primary_key": [(11, "duplicate", 3, 1, 20), (None, "null_key", 1, 22, 22)],
    "check_unique_zoning": [("lr1", "lr1", 2, 9, 1)],
    "check_foreign_keys": [(2, "permit_dates", 21), (2, "permit_type_dim", 21)],
    "join_fanout_audit": [("1 main st", 2, 2, 4, 2)],
    "neighborhood_relabelling": [("zoo", "harbor", 1, 4)],
    "permits_vs_prices_monthly where price > 0 OR permit_count > 0": [
        ("hill", date(2022, 12, 1), 200.0, 1, 9),
        ("hill", date(2023, 1, 1), 110.0, 0, 0),
        ("hill", date(2023, 5, 1), 490.0, 1, -5),
        ("hill", date(2025, 5, 1), 90.0, 0, 0),
        ("hill", date(2025, 12, 1), None, 1, 4),
    ],
    "yearly_price_change": [
        ("hill", 2022, 1, 200.0, None),
        ("hill", 2023, 2, 300.0, 1.5),
        ("hill", 2025, 1, 90.0, None),
    ],
    # Demolished and new units are (1, 10) for Harbor, (0, 4) for Zoo and (3, 16) for Hill.
    "demolition_new_units_correlation": [
        ("c", 3, 4, 30, 18 / math.sqrt(14 / 3 * 72)),
        ("nc", 1, 6, 1, None),
    ],
    "permit_processing_times": [
        (2022, "new", 1, 0, None, None, 0, None),
        (2023, "new", 4, 2, 20.0, 28.0, 1, 90.0),
        (2025, "new", 1, 0, None, None, 0, None),
    ],
    "quarterly_net_units where neighborhood = 'harbor'": [
        ("harbor", date(2023, 1, 1), 1, 0, 1),
        ("harbor", date(2023, 4, 1), 8, 1, 8),
    ],
    "approx_dimension_sizes": [
        ("2022", 1, 1, 1, 1),
        ("2023", 5, 4, 2, 2),
        ("2025", 1, 1, 1, 1),
        ("all", 7, 6, 2, 2),
    ],
    "screening_rule_metrics where feature IN ('v1', 'v3')": [
        ("v1", "high", 2, 1, 0, 1, 0.5, 1.0, 2 / 3),
        ("v1", "low", 1, 2, 1, 0, 0.0, 0.0, 0.0),
        ("v3", "high", 3, 0, 1, 0, 0.0, 0.0, 0.0),
        ("v3", "low", 3, 0, 1, 0, 0.0, 0.0, 0.0),
    ],
    "fraud_correlation_heatmap where row_rank = 2 AND column_rank <= 4": [
        ("v1", "class", 2, 1, 3**-0.5),
        ("v1", "v1", 2, 2, 1.0),
        ("v1", "v2", 2, 3, -1.0),
        ("v1", "amount", 2, 4, None),
    ],
    "csv_schema_inference where column_name IN ('ID', 'V1', 'CLASS')": [
        ("ID", "bigint", 0, 4, 0, 0),
        ("V1", "double", 0, 0, 4, 0),
        ("CLASS", "bigint", 0, 4, 0, 0),
    ],
    "workbook_header_audit where NOT collides AND final_name = normalized_header": [
        (1, 2, "Condo Parcel or Plat Y/N", *["condo_parcel_or_plat_y_n"] * 2, False)
    ],
    "feed_drift where feature IN ('v1', 'v2')": [
        ("v1", 2, 3.0, 2.0),
        ("v2", 0, None, None),
    ],
    "repeated_payments": [(0, 1, 2, 0, False), (2, 3, 2, 1, True)],
}


@pytest.mark.parametrize("name", SORTED_REPORTS)
def test_report_returns_expected_rows_in_order(spark, known_dir, name):
    assert JOBS[name](spark, known_dir).collect() == SORTED_REPORTS[name]


@pytest.mark.parametrize(
    "question", EXPECTED_RESULTS, ids=lambda query: query.split()[0]
)
def test_job_returns_expected_rows(spark, known_dir, question):
    name, _, condition = question.partition(" where ")
    result_df = JOBS[name](spark, known_dir).filter(condition or "true")
    assert_same_rows(
        result_df.drop("position", "dwelling_unit_id").collect(),
        EXPECTED_RESULTS[question],
    )


def test_preview_rows_reads_requested_table(spark, known_dir):
    preview_df = JOBS["preview_rows"](
        spark, known_dir, count=1, table="card_transactions"
    )
    assert collect_sorted_rows(preview_df, "side", "id", "v1") == [
        ("head", 0, -3.0),
        ("tail", 3, 3.0),
    ]


def test_screening_metrics_include_every_rule_for_empty_input(spark, tmp_path):
    metrics_df = JOBS["screening_rule_metrics"](
        spark, add_file(tmp_path, "card_transactions", [])
    )
    assert [row[2:] for row in set(metrics_df.collect())] == [(0,) * 7] * 56
