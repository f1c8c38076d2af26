"""End-to-end tests for landing, processing, curation, serving and profiling, including reruns and failure recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from starmere import settings
from starmere.analytics.curated import REVIEWER_COHORT, YEARLY_TRENDS
from starmere.operators.quality import STRICT_RULES, RowLossError
from starmere.plans import curation, landing, processing, serving
from starmere.plans.full_run import run_lake
from starmere.plans.profiling import profile_dataset
from tests.compare import assert_same_rows
from tests.failures import inject_write_failure, inject_failure
from tests.rows import (
    HEADER,
    SALT,
    format_csv_file,
    list_data_files,
    epoch,
    hash_account,
    make_processed_df,
    make_raw_df,
    make_review,
    write_files,
)


def get_audit_counts(lake, stage: str) -> dict[str, int]:
    return dict(
        lake.audit.this_run()
        .filter(f"stage = '{stage}'")
        .select("metric", "row_count")
        .collect()
    )


def test_landing_accounts_for_every_record_and_is_idempotent(spark, lake, tmp_path):
    reversed_header = ",".join(["Source", *reversed(HEADER.split(","))])
    files = {
        "a/b=1/mapped.txt": f"{reversed_header}\nweb,t,s,9,five,2,1,n,u,p,7\nshort,record\n",
        "renamed.csv": "Key,Text\n1,t\n",
        "empty.csv": "",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    for _ in range(2):
        landing.land_files(lake, landing_dir)
    assert_same_rows(
        landing.read_raw_zone(lake),
        [("7", "p", "u", "n", "1", "2", "five", "9", "s", "t")],
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine("landing")),
        [
            ("a/b=1/mapped.txt", "short,record", "malformed_row"),
            ("renamed.csv", "Key,Text", "refused_file"),
            ("empty.csv", "", "refused_file"),
        ],
    )
    assert get_audit_counts(lake, "landing") == {
        "copied_records": 1,
        "skipped_records": 1,
        "refused_files": 2,
    }
    assert all(
        path.read_text().startswith('"Id","ProductId",')
        for path in list_data_files(lake.raw)
    )


def test_raw_zone_preserves_text_exactly(lake, tmp_path):
    # Synthetic values that CSV writers and readers tend to alter.
    texts = [
        " pad ",
        '"',
        '""',
        'a""b',
        '\\"',
        "end\\",
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "\0x",
        "\ufeffx",
        "null",
        "Id",
    ]
    rows = [dict.fromkeys(make_review(1), text) for text in [*texts, None]]
    landing.land_files(
        lake, write_files(tmp_path / "landing", {"a.csv": format_csv_file(*rows)})
    )
    assert_same_rows(landing.read_raw_zone(lake), [row.values() for row in rows])


def test_processing_overwrites_zone_and_preserves_audit_history(spark, lake):
    processing.process_reviews(
        replace(lake, run_id="earlier"),
        make_raw_df(spark, make_review(9, review_time=0)),
        SALT,
    )
    expected = [
        make_review(1, review_time=epoch(2023)),
        make_review(2, review_time=None),
    ]
    processing.process_reviews(
        lake,
        make_raw_df(spark, *expected, make_review(1, review_time=5), make_review(None)),
        SALT,
    )
    assert_same_rows(
        spark.read.parquet(lake.processed.path), make_processed_df(spark, *expected)
    )
    expected_counts = {
        "raw": 4,
        "quarantined": 1,
        "valid": 3,
        "duplicates_removed": 1,
        "processed": 2,
    }
    assert get_audit_counts(lake, "processing") == expected_counts
    assert get_audit_counts(lake, "null_counts")["review_time"] == 1
    assert_same_rows(
        lake.audit.all_runs().select("run_id").distinct(),
        [("earlier",), (lake.run_id,)],
    )


def test_row_loss_gate_fails_after_quarantining_and_before_publishing(spark, lake):
    lake.processed.replace(make_processed_df(spark, make_review(9)))
    with pytest.raises(RowLossError):
        processing.process_reviews(
            lake,
            make_raw_df(spark, make_review(1), make_review(None), make_review(None)),
            SALT,
        )
    assert_same_rows(lake.processed.read().select("id"), [(9,)])
    assert spark.read.parquet(lake.quarantine("reviews")).count() == 2


def test_quarantine_release_is_idempotent_and_insert_only(spark, lake):
    raw_df = make_raw_df(
        spark,
        make_review(1),
        make_review(2),
        make_review(3),
        make_review(1, score=9),
        make_review(4, score=9),
        make_review(None),
    )
    processing.process_reviews(lake, raw_df, SALT, STRICT_RULES)
    assert [processing.release_quarantine(lake, SALT).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(
        lake.processed.read().select("id", "score"), [(1, 5), (2, 5), (3, 5), (4, 9)]
    )


def test_failed_run_resumes_without_rerunning_completed_stages(spark, lake, tmp_path):
    lake = replace(lake, database="restarted")
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "a.csv": format_csv_file(
                make_review(1), make_review(2, score=2, user_id=None)
            )
        },
    )
    with inject_failure(processing, "validate", after=True):
        run_lake(lake, landing_dir, SALT)
    raw_files = list_data_files(lake.raw)
    with inject_failure(curation, "publish", after=True):
        run_lake(lake, landing_dir, SALT)
    processed_files = list_data_files(lake.processed.path)
    assert not spark.catalog.databaseExists("restarted")

    run_lake(lake, landing_dir, SALT)
    assert (list_data_files(lake.raw), list_data_files(lake.processed.path)) == (
        raw_files,
        processed_files,
    )
    assert_same_rows(spark.table("restarted.yearly_review_trends"), [(2024, 2, 3.5, 1)])
    assert (
        spark.catalog.getTable("restarted.top_reviewer_cohort").tableType == "EXTERNAL"
    )


def test_cohort_is_served_sorted_and_overwritten_on_rerun(spark, lake):
    curation.curate(
        lake,
        make_processed_df(
            spark, *(make_review(review_id, user_id="gone") for review_id in range(10))
        ),
    )
    assert serving.serve(lake, REVIEWER_COHORT).count() == 1

    scores = (
        [("ann", 5)] * 10
        + [(None, 1)] * 10
        + [("bob", 4)] * 11
        + [("bob", 3)]
        + [("cy", 1)] * 9
    )
    reviews = [
        make_review(review_id, user_id=account, score=score)
        for review_id, (account, score) in enumerate(scores)
    ]
    curation.curate(lake, make_processed_df(spark, *reviews))
    served_rows = serving.serve(lake, REVIEWER_COHORT).collect()
    assert served_rows == [
        (hash_account("bob"), 12, 3.92, 1.09),
        (None, 10, 1.0, -1.83),
        (hash_account("ann"), 10, 5.0, 2.17),
    ]
    expected_counts = {
        "input": 41,
        "yearly_review_trends": 1,
        "helpfulness_by_score_band": 4,
        "top_reviewer_cohort": 3,
    }
    assert get_audit_counts(lake, "curation") == expected_counts


def test_other_sessions_read_previous_rows_until_publish_succeeds(spark, lake):
    def query_from_new_session() -> list:
        return (
            spark.newSession()
            .sql(
                "SELECT ReviewYear, AvgScore FROM lasting_reports.yearly_review_trends"
            )
            .collect()
        )

    lake = replace(lake, database="lasting")
    curation.curate(lake, make_processed_df(spark, make_review(1, score=1)))
    serving.register_all(lake)
    for score in (2, 3):
        trends_df = YEARLY_TRENDS.build(
            make_processed_df(spark, make_review(1, score=score))
        )
        with inject_write_failure():
            curation.publish(lake, YEARLY_TRENDS, trends_df)
        assert query_from_new_session() == [(2024, score - 1)]
        curation.publish(lake, YEARLY_TRENDS, trends_df)
        assert query_from_new_session() == [(2024, score)]


def test_serving_or_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        serving.serve(lake, YEARLY_TRENDS)
    with pytest.raises(FileNotFoundError):
        curation.read_curated(lake, YEARLY_TRENDS)


def test_export_writes_single_sorted_csv_with_bom(spark, lake, tmp_path):
    reviews = [
        make_review(1),
        make_review(2, score=4),
        make_review(3, review_time=None),
        make_review(4, review_time=0, user_id=None),
    ]
    curation.curate(lake, make_processed_df(spark, *reviews))
    serving.export_reports(lake, str(tmp_path / "out"))
    expected = "ReviewYear,TotalReviews,AvgScore,UniqueReviewers\n,1,5,1\n1970,1,5,0\n2024,2,4.5,2\n"
    assert (tmp_path / "out/yearly_review_trends.csv").read_bytes() == expected.encode(
        "utf-8-sig"
    )


def test_profiler_writes_json_report_for_arbitrary_csv_schema(spark, lake, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": 'Phone,Score\n"1,\n2",05\n,4.7\n'}
    )
    metrics_df = profile_dataset(spark, input_dir, "csv", lake.report("profile"))
    assert {row[:2]: row[2] for row in metrics_df.collect()} == {
        ("row_count", ""): "2",
        ("column_count", ""): "2",
        ("type", "Phone"): "string",
        ("type", "Score"): "double",
        ("null_count", "Phone"): "1",
        ("null_count", "Score"): "0",
        ("score_count", "5"): "1",
        ("pii_candidate", "Phone"): "true",
    }
    (report_path,) = Path(lake.report("profile")).rglob("*.json")
    entry = json.loads(report_path.read_text().splitlines()[0])
    assert (entry["input_path"], entry["format"]) == (input_dir, "csv") and entry[
        "profiled_at_utc"
    ]


@pytest.mark.parametrize("whole_file_bytes", [10, 1 << 20])
def test_profiler_uses_most_common_header_and_reports_skipped_files(
    spark, tmp_path, set_setting, whole_file_bytes
):
    set_setting(settings.WHOLE_FILE_BYTES.key, whole_file_bytes)
    set_setting(settings.CHUNK_LINES.key, 5)
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": "Id\n1", "b.csv": "Id\n2", "large.csv": "x,y" + "\n1,2" * 100},
    )
    metrics_df = profile_dataset(spark, input_dir, "csv", str(tmp_path / "report"))
    actual_df = metrics_df.filter("metric IN ('row_count', 'file_left_out')")
    assert_same_rows(
        actual_df, [("row_count", "", "2"), ("file_left_out", "large.csv", "x,y")]
    )


def test_profiler_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="Unsupported file_format: orc"):
        profile_dataset(spark, "in", "orc", "out")
