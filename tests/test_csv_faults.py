"""Tests that malformed CSV records are reported with their location. All malformed files are synthetic."""

import logging
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from formcast.plans.inputs import InputTables
from formcast.sources import downloads
from formcast.sources.csv_tables import csv_faults, read_csv_table, write_csv_table
from formcast.sources.download_faults import find_download_errors
from tests.support import assert_rows_equal, collect_rows, sample_data_dir, table

STATS_SCHEMA = "week int, team string, `yards.total` double"
FILES_SCHEMA = "file_id bigint, dataset string, fetched_at timestamp, body string"
VALID_ROWS = [
    (1, "A", 300.0),
    (5, "NA", None),
    (6, None, None),
    (7, 'B, "the" second', 1.5),
]
EXPECTED_ERRORS = [
    ("one.csv", 2, "week", "unreadable", "two"),
    ("one.csv", 2, "yards.total", "unreadable", "1,200"),
    ("one.csv", 3, "", "cell_count", "3,A"),
    ("two.csv", 1, "", "cell_count", "4,B,10,extra"),
    ("two.csv", 5, "week", "unreadable", "99999999999"),
]


@pytest.fixture
def folder(tmp_path):
    (stats_dir := tmp_path / "stats").mkdir()
    (stats_dir / "one.csv").write_text(
        'week,team,yards.total\n1,A,300\ntwo,A,"1,200"\n\n3,A\n'
    )
    lines = [
        "week,team,yards.total",
        "4,B,10,extra",
        "5,NA,NA",
        "6,,",
        '7,"B, ""the"" second",1.5',
        "99999999999,B,2",
    ]
    (stats_dir / "two.csv").write_bytes("\r\n".join(lines).encode())
    return str(stats_dir)


def with_file_basename(errors_df):
    return errors_df.withColumn("file", F.substring_index("file", "/", -1))


@pytest.mark.parametrize("multi_line", [False, True])
def test_reports_all_errors_with_file_and_record_number(spark, folder, multi_line):
    assert_rows_equal(
        with_file_basename(csv_faults(spark, folder, STATS_SCHEMA, multi_line)),
        EXPECTED_ERRORS,
    )


def test_default_mode_keeps_and_reports_malformed_records(
    spark, folder, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        stats = read_csv_table(
            spark, folder, STATS_SCHEMA, quarantine=f"{tmp_path}/faults"
        )
    assert_rows_equal(
        stats,
        [
            *VALID_ROWS,
            (None, "A", None),
            (3, "A", None),
            (4, "B", 10.0),
            (None, "B", 2.0),
        ],
    )
    assert (
        "5 faults, such as unreadable week in record 2 of" in caplog.text
        and "one.csv" in caplog.text
    )
    assert_rows_equal(
        with_file_basename(spark.read.parquet(f"{tmp_path}/faults")), EXPECTED_ERRORS
    )


def test_drop_mode_is_unaffected_by_column_pruning(spark, folder):
    stats = read_csv_table(spark, folder, STATS_SCHEMA, on_fault="drop")
    assert_rows_equal(stats, VALID_ROWS)
    assert_rows_equal(stats.select("team"), [(team,) for _, team, _ in VALID_ROWS])
    assert stats.count() == len(VALID_ROWS)


def test_fail_mode_reports_first_error_without_schema(spark, folder):
    with pytest.raises(
        ValueError, match=r"2 faults, such as cell_count in record 3 of .*one\.csv"
    ):
        read_csv_table(spark, folder, on_fault="fail")


def test_record_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    malformed = (1, 777, 778, 4000)
    path = tmp_path / "large.csv"
    path.write_text(
        "n,value\n"
        + "".join(f"{n},{'?' if n in malformed else n}\n" for n in range(1, 4001))
    )
    assert_rows_equal(
        csv_faults(spark, str(path), "n int, value int").select("record_no"),
        [(n,) for n in malformed],
    )


def test_multiline_record_counts_as_one_record(spark, tmp_path):
    (path := tmp_path / "notes.csv").write_text('note,n\n"a\nb",1\n"c\nd",x\n')
    assert_rows_equal(
        csv_faults(spark, str(path), "note string, n int").drop("file"),
        [(2, "n", "unreadable", "x")],
    )


def test_corrupt_record_in_written_table_fails_query_and_is_located(spark, tmp_path):
    write_csv_table(
        table(spark, "n int, x double", [(1, 0.5), (2, None)]).coalesce(1),
        str(tmp_path),
    )
    (tmp_path / "part-added.csv").write_text("n,x\n3,0.5\n4,0..5\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        collect_rows(read_csv_table(spark, str(tmp_path)))
    assert_rows_equal(
        with_file_basename(csv_faults(spark, str(tmp_path))),
        [("part-added.csv", 2, "x", "unreadable", "0..5")],
    )


def test_download_errors_use_physical_line_numbers(spark):
    header = "season,week,home_team,away_team,game_type,moneyline_home,home_ml,div_game,notes"
    lines = [
        "",
        header,
        '2025,1,A,B,REG,junk," 1,5 ",1.0,?',
        "",
        header,
        "2025,x,NA,B,REG,,,,",
        "2025,2",
        " ",
    ]
    bodies = {
        1: ("schedules", "\N{BYTE ORDER MARK}" + "\r\n".join(lines)),
        2: ("team_stats", "season,week,team,yards,yards\n2147483648,1,A,inf,3"),
        3: ("team_stats", "\n\r\n"),
        4: ("schedules", None),
        5: ("schedules", header),
        6: ("rosters", None),
    }
    files = [
        (file_id, dataset, datetime(2026, 1, 1, tzinfo=UTC), body)
        for file_id, (dataset, body) in bodies.items()
    ]
    expected = [
        (1, 3, "home_ml", "unreadable", " 1,5 ", False),
        (1, 3, "div_game", "unreadable", "1.0", False),
        (1, 5, "", "repeated_header", header, True),
        (1, 6, "week", "unreadable", "x", True),
        (1, 6, "home_team", "missing_key", "NA", True),
        (1, 7, "", "cell_count", "2025,2", True),
        (1, 8, "", "cell_count", " ", True),
        (2, 2, "season", "unreadable", "2147483648", True),
        (2, 2, "season_type", "missing_key", None, True),
        (2, 2, "yards", "unreadable", "inf", True),
        (3, 0, "", "no_header", None, False),
        (4, 0, "", "no_header", None, False),
    ]
    assert_rows_equal(
        find_download_errors(table(spark, FILES_SCHEMA, files)).drop("dataset"),
        expected,
    )


def test_rejected_line_counts_match_loaders(spark):
    files = InputTables(spark, sample_data_dir("sf0.01")).raw_files
    rejected_df = downloads.load_schedules(files).rejected.unionByName(
        downloads.load_team_stats(files).rejected
    )
    flagged_df = (
        find_download_errors(files)
        .filter("line_rejected")
        .select("file_id", "line_no")
        .distinct()
    )
    expected = collect_rows(rejected_df.groupBy("file_id").count())
    assert len(expected) > 3
    assert_rows_equal(flagged_df.groupBy("file_id").count(), expected)
