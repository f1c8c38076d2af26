"""Tests for CSV and JSON parsing and landing directory listing. Malformed inputs are synthetic."""

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere import settings
from starmere.sources import landing
from starmere.sources.csv_passages import chunk_archive, read_chunks
from starmere.sources.csv_records import (
    filter_accepted_records,
    explode_records,
    refused_files,
    parse_typed_records,
)
from starmere.sources.json_lines import parse_typed_objects, parse_untyped_objects
from starmere.sources.landing import build_manifest, unpack_archive
from tests.compare import assert_same_rows
from tests.rows import HEADER, format_csv_line, table, write_files

_ARCHIVE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_text string"


def make_archive_df(spark, file_contents: dict[str, str]) -> DataFrame:
    return table(
        spark,
        [
            (path, datetime(2025, 1, 2, 3, 4, 5, 6), text)
            for path, text in file_contents.items()
        ],
        _ARCHIVE_SCHEMA,
    )


def extract_records(chunks_df: DataFrame) -> DataFrame:
    return (
        explode_records(chunks_df)
        .filter("record IS NOT NULL")
        .select("file_path", "header", "cells")
    )


@pytest.mark.parametrize("passage_lines", [None, 1, 5])
def test_random_csv_fields_round_trip_for_any_chunk_size(
    spark, tmp_path, set_setting, passage_lines
):
    if passage_lines:
        set_setting(settings.WHOLE_FILE_BYTES.key, 0)
        set_setting(settings.CHUNK_LINES.key, passage_lines)
        set_setting("spark.sql.files.maxPartitionBytes", 700)
    rng, file_contents, expected = Random(2), {}, []
    for name, line_ending in (
        ("unix.csv", "\n"),
        ("windows.csv", "\r\n"),
        ("gaps.csv", "\n\n"),
    ):
        header = ["first", "second\nline"]
        records = [
            [
                "".join(rng.choices('a ,""\n\n\r\\é', k=rng.randrange(7)))
                for _ in range(rng.randint(2, 4))
            ]
            for _ in range(150)
        ]
        file_contents[name] = "\ufeff\n" + line_ending.join(
            map(format_csv_line, [header, *records])
        )
        expected += [
            (name, header, [field or None for field in record]) for record in records
        ]
    assert_same_rows(
        extract_records(read_chunks(spark, write_files(tmp_path, file_contents))),
        expected,
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_quote_in_unquoted_field_is_literal(
    spark, tmp_path, set_setting, whole_file_bytes
):
    set_setting(settings.WHOLE_FILE_BYTES.key, whole_file_bytes)
    set_setting(settings.CHUNK_LINES.key, 1)
    landing_dir = write_files(tmp_path, {"a.csv": 'x,y\n1,9" pan\n2,"b\nc"\n3,d'})
    records_df = extract_records(read_chunks(spark, f"{landing_dir}/a.csv")).drop(
        "header"
    )
    assert_same_rows(
        records_df,
        [("a.csv", ["1", '9" pan']), ("a.csv", ["2", "b\nc"]), ("a.csv", ["3", "d"])],
    )


@pytest.mark.parametrize("whole_file_bytes", [1, 7, 1000])
def test_every_file_is_read_once_or_reported_regardless_of_path(
    spark, tmp_path, set_setting, whole_file_bytes
):
    set_setting(settings.WHOLE_FILE_BYTES.key, whole_file_bytes)
    data_paths = [
        "a.csv",
        "_src=web/a.csv",
        ".x/b.csv",
        ".k=v/c.txt",
        "_in/A.CSV",
        "_metadata.csv",
        "12:30.csv",
    ]
    skipped_paths = ["_SUCCESS", ".a.csv.partial", "b.csv._COPYING_"]
    landing_dir = write_files(
        tmp_path,
        dict.fromkeys(data_paths + skipped_paths, '\ufeffx,y\r\n1,"é\n\nb"\n\n2,c'),
    )
    chunks_df = read_chunks(spark, landing_dir)
    expected = [
        (path, ["x", "y"], fields)
        for path in data_paths
        for fields in (["1", "é\n\nb"], ["2", "c"])
    ]
    assert_same_rows(extract_records(chunks_df), expected)
    skipped_df = refused_files(parse_typed_records(chunks_df)).filter(
        "verdict = 'not_opened'"
    )
    assert_same_rows(skipped_df.select("file_path"), zip(skipped_paths))


def test_large_field_is_not_truncated(spark):
    text = 'a "quote",\n' * 100_000
    records_df = extract_records(
        chunk_archive(
            make_archive_df(spark, {"a.csv": "x,y\n" + format_csv_line([1, text])})
        )
    )
    assert records_df.first()["cells"] == ["1", text]


def test_malformed_field_marks_only_its_record_as_corrupt(spark):
    lines = [
        HEADER,
        "1,p,u,n,+1,02,5,9,s,t",
        "2,p,u,n,1,2,4.7,9,s,t",
        "3,p,u",
        "4,p,u,n,1,2,5,9,s,t,x",
        '5,,"",,,,,,,',
    ]
    files = {
        "a.csv": "\n".join(lines),
        "b.csv": HEADER.replace("Summary,Text", "Text,Summary") + "\n1",
        "c.csv": "",
    }
    typed_df = parse_typed_records(chunk_archive(make_archive_df(spark, files)))
    assert_same_rows(
        filter_accepted_records(typed_df).select(
            "id", "user_id", "score", "review_text", "is_corrupt"
        ),
        [
            (1, "u", 5, "t", False),
            (2, "u", None, "t", True),
            (3, "u", None, None, True),
            (4, "u", 5, "t", True),
            (5, None, None, None, False),
        ],
    )
    assert_same_rows(
        refused_files(typed_df), [("b.csv", "reordered"), ("c.csv", "empty")]
    )


def test_json_values_must_match_column_types(spark):
    expected = {
        '{"Score": 5, "Id": 9007199254740993, "Text": "\\u00e9\\n"}': (
            9007199254740993,
            5,
            "é\n",
            False,
        ),
        '{"Id": 1, "Score": null, "Text": "", "score": "x", "More": {"Id": 2}}': (
            1,
            None,
            "",
            False,
        ),
        '{"Id": 1, "Score": "5", "Text": 12}': (1, None, "12", True),
        '{"Id": 1.0, "Score": 3000000000, "Text": [true]}': (
            None,
            None,
            "[true]",
            True,
        ),
        '{"Id": 1} trailing': (None, None, None, True),
        '{"Id": 1},{}]} trailing': (None, None, None, True),
        '[{"Id": 1}]': (None, None, None, True),
        '{"Id":1}],"items":[{"Id":2,"Score":5}': (None, None, None, True),
        '{"Id":3,"Meta":{"a":1,"a":2}}': (3, None, None, False),
        '{"Id":4,"Score":{"a":1,"a":2}}': (4, None, None, True),
    }
    lines_df = table(
        spark, enumerate([*expected, "", " \t"]), "line_id bigint, json_line string"
    )
    assert_same_rows(
        parse_typed_objects(lines_df).select(
            "line_id", "id", "score", "review_text", "is_corrupt"
        ),
        [(line_id, *values) for line_id, values in enumerate(expected.values())],
    )
    objects_df = (
        parse_untyped_objects(lines_df).filter("object IS NOT NULL").select("line_id")
    )
    assert_same_rows(
        objects_df,
        [
            (line_id,)
            for line_id, values in enumerate(expected.values())
            if any(values[:3])
        ],
    )


def test_manifest_lists_empty_and_hidden_files_with_modification_times(spark, tmp_path):
    file_contents = {
        "top.csv": "é",
        "a b/k=v/_empty.txt": "",
        **{f"day={day}/in/x.csv": "12345" for day in range(40)},
    }
    unpack_archive(make_archive_df(spark, file_contents), str(tmp_path))
    modified_at = datetime(2025, 1, 2, 3, 4, 5, 6)
    expected = [
        (path, *path.rpartition("/")[::2], len(text.encode()), modified_at)
        for path, text in file_contents.items()
    ]
    assert_same_rows(build_manifest(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("pattern", ["{}.csv", "one/{}.csv", "one/{}/deep/a.csv"])
def test_listing_is_distributed_across_tasks_with_few_top_level_directories(
    spark, tmp_path, monkeypatch, pattern
):
    monkeypatch.setattr(landing, "_ENTRIES_PER_BATCH", 7)
    paths = [pattern.format(i) for i in range(400)]
    files_df = landing.list_files(
        spark, write_files(tmp_path, dict.fromkeys(paths, "x"))
    )
    partition_id_by_path = dict(
        files_df.filter("size_bytes = 1")
        .select("file_path", F.spark_partition_id())
        .collect()
    )
    assert sorted(partition_id_by_path) == sorted(paths)
    assert len(set(partition_id_by_path.values())) >= min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out of the landing folder"):
        unpack_archive(
            make_archive_df(spark, {"../outside.csv": "x"}), str(tmp_path / "landing")
        )
    assert not (tmp_path / "outside.csv").exists()
