"""End-to-end CLI tests covering the lifecycle of a data lake."""

import pytest

from starmere import settings
from starmere.cli import main
from tests.compare import assert_same_rows
from tests.rows import (
    SALT,
    format_csv_file,
    hash_account,
    make_review,
    table,
    write_files,
)


@pytest.fixture
def run(lake, set_setting):
    set_setting(settings.SALT.key, SALT)
    set_setting(settings.NEXT_SALT.key, "made-up-next-salt")
    return lambda *args: main(["--lake", lake.root, *map(str, args)])


def test_ingests_queries_and_exports_end_to_end(run, tmp_path, capsys):
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.csv": format_csv_file(make_review(1), make_review(2, score=2))},
    )
    assert run("run", landing_dir) == 0
    assert (
        run(
            "sql",
            "SELECT ReviewYear, AvgScore FROM yearly_review_trends ORDER BY ReviewYear",
        )
        == 0
    )
    assert "|2024      |3.5     |" in capsys.readouterr().out
    assert run("export", tmp_path / "out") == 0
    assert (tmp_path / "out/helpfulness_by_score_band.csv").exists()


def test_aborted_load_returns_error_exit_code(run, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "a.csv": format_csv_file(
                make_review(1), make_review(2, score=9), make_review(3, score=0)
            )
        },
    )
    assert run("process", landing_dir, "--strict") == 1


@pytest.mark.parametrize("job", ["curate", "compact", "report top_reviewers"])
def test_raises_when_processed_zone_is_missing(run, job):
    with pytest.raises(FileNotFoundError, match="no processed zone"):
        run(*job.split())


def test_inspect_writes_reports_without_loading_data(spark, run, lake, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "a.csv": format_csv_file(make_review(1, score="five")) + "2,short",
            "b.csv": "",
        },
    )
    assert run("inspect", landing_dir) == 0
    counts_df = spark.read.parquet(lake.report("landing_row_count_check"))
    assert_same_rows(
        counts_df, [("a.csv", False, 2, 1, 0, 1), ("b.csv", True, 0, 0, 0, 0)]
    )
    assert_same_rows(
        spark.read.parquet(lake.report("csv_cast_failures")),
        [("Score", "five", "not_integer", 1, 1)],
    )
    assert not lake.processed.years()


def test_rejects_mismatched_salt_before_loading(run, lake, tmp_path):
    lake.confirm_salt("made-up-earlier-salt")
    with pytest.raises(ValueError, match="another salt"):
        run(
            "process",
            write_files(
                tmp_path / "landing", {"a.csv": format_csv_file(make_review(1))}
            ),
        )
    assert not lake.processed.years()
