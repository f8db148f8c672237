import inspect

import pytest

from lotledger import cli
from lotledger.sources.stored import StoredTable
from tests.helpers import add_file, permit, collect_sorted_rows


@pytest.fixture(autouse=True)
def reuse_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for job in cli.find_jobs().values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("spark", "data_dir")


def test_runs_job_with_options_and_writes_result(spark, tmp_path, output_dir, capsys):
    data_dir = add_file(tmp_path, "permits_raw", [permit(1), permit(2)])
    path_args = [
        "--data",
        data_dir,
        "--output",
        output_dir,
        "--result",
        f"{tmp_path}/counts",
    ]
    cli.main(["monthly_permit_counts", *path_args, "--set", "year=2023"])
    result_df = StoredTable(spark, f"{tmp_path}/counts").read()
    assert collect_sorted_rows(result_df) == [("2023-05", 2)]
    assert "2023-05" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("--set=year=2023", "has no option year"),
        ("--output=somewhere", "writes no tables"),
    ],
)
def test_rejects_unsupported_job_option(capsys, option, complaint):
    with pytest.raises(SystemExit):
        cli.main(["preview_rows", "--data", "anywhere", option])
    assert f"preview_rows {complaint}" in capsys.readouterr().err
