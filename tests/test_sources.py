import math
import shutil
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formcast.operators.form import metric_names
from formcast.plans.ingestion import jobs
from formcast.session import get_shuffle_partitions
from formcast.sources import downloads
from formcast.sources.csv_tables import read_csv_table, write_csv_table
from tests.support import assert_rows_equal, collect_rows, table

FILES_SCHEMA = "file_id bigint, dataset string, fetched_at timestamp, body string"
EARLY = datetime(2026, 1, 1, tzinfo=UTC)
LATE = datetime(2026, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text(' a,"\\\r\n\t#\0雨\N{BYTE ORDER MARK}', max_size=6),
        min_size=60,
        max_size=100,
    )
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [
        (text, n, text)
        for n, text in enumerate(
            [*texts, None, "", "NA", "NaN", "\r", "a\r\nb", "x\n" * 50_000]
        )
    ]
    path = str(tmp_path_factory.mktemp("csv") / "texts")
    write_csv_table(table(spark, "first string, n int, last string", rows), path)
    assert_rows_equal(read_csv_table(spark, path), rows)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text(' a,"\\\t#\0雨\N{BYTE ORDER MARK}', max_size=6),
        min_size=60,
        max_size=100,
    )
)
def test_csv_round_trips_arbitrary_single_line_text(spark, tmp_path_factory, texts):
    rows = [
        (text, text)
        for text in [*texts, None, "", " ", "NA", "\0", "#", "\N{BYTE ORDER MARK}"]
    ]
    path = str(tmp_path_factory.mktemp("csv") / "texts")
    write_csv_table(
        table(spark, "first string, last string", [*rows, ("first", "last")]), path
    )
    assert_rows_equal(read_csv_table(spark, path), [*rows, ("first", "last")])


def test_large_csv_is_splittable_even_with_multiline_fields(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "10k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for index, note in enumerate(('a "b", c', "a\nb")):
        rows = [(n, note) for n in range(20_000)]
        table_dir = tmp_path / f"own-{index}"
        write_csv_table(
            table(spark, "n int, note string", rows).coalesce(1), str(table_dir)
        )
        external_file = shutil.copy(
            *table_dir.glob("*.csv"), tmp_path / f"foreign-{index}.csv"
        )
        for path in (table_dir, external_file):
            df = read_csv_table(spark, str(path))
            assert df.select(F.spark_partition_id()).distinct().count() > 3
            assert_rows_equal(df, rows)


def test_csv_round_trips_empty_table(spark, tmp_path):
    for df in (
        make_key_value_table(spark),
        make_key_value_table(spark, a=1).repartition(2).filter("rand() > 1").distinct(),
    ):
        write_csv_table(df, str(tmp_path))
        assert_rows_equal(read_csv_table(spark, str(tmp_path)), [])


def test_csv_preserves_numbers_and_timestamps_and_overwrites_previous_output(
    spark, tmp_path
):
    pre_epoch = datetime(1850, 1, 1, tzinfo=UTC)
    rows = [
        (1, 0.1 + 0.2, LATE),
        (2, -math.inf, pre_epoch),
        (3, math.nan, None),
        (4, None, None),
    ]
    for _ in range(2):
        write_csv_table(
            table(spark, "n int, x double, at timestamp", rows), str(tmp_path / "t")
        )
    assert_rows_equal(read_csv_table(spark, str(tmp_path / "t")), rows, tolerance=0)


def test_csv_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_load_schedules_returns_empty_table_without_downloads(spark, tmp_path):
    downloads.save_downloads(table(spark, FILES_SCHEMA, []), str(tmp_path))
    assert_rows_equal(
        downloads.load_schedules(downloads.read_downloads(spark, str(tmp_path))).rows,
        [],
    )


def test_external_csv_schema_inference_excludes_only_non_numeric_metrics(
    spark, tmp_path
):
    path = tmp_path / "stats.csv"
    path.write_text(
        "season,team,yards,pct,untracked,junk\r\n2025,A,NA,inf,,7\r\n2025,B,3,0.5,,x\r\n"
    )
    stats = read_csv_table(spark, str(path))
    assert metric_names(stats) == ["yards", "pct", "untracked"]
    assert_rows_equal(
        stats, [(2025, "A", None, math.inf, None, "7"), (2025, "B", 3, 0.5, None, "x")]
    )


def test_reingestion_removes_stale_season_partitions(
    spark, league, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    first_run = collect_rows(
        jobs.ingest_seasons(spark, league, seasons=[2022, 2023], out_dir=str(tmp_path))
    )
    second_run = jobs.ingest_seasons(
        spark, league, seasons=[2023], out_dir=str(tmp_path)
    )
    assert_rows_equal(second_run, [row for row in first_run if row[1] == 2023])


def test_rejects_malformed_lines_and_keeps_latest_valid_record(spark):
    # Synthetic, deliberately malformed input.
    header = "week,season,team,season_type,yards,yards"
    malformed_csv = f"{header}\n1,2025,A,REG,1,9\n1,2025,A,REG,x,9\n1,2025,A\n{header}\n1.0,2025,A,REG,1,9\n2,2025,NA,REG,1,9"
    older_csv = "season,week,team,season_type,yards\n2025,1,A,REG,5\n2025,2,A,REG, 6 "
    files = table(
        spark,
        FILES_SCHEMA,
        [(1, "team_stats", LATE, malformed_csv), (2, "team_stats", EARLY, older_csv)],
    )
    valid, rejected = downloads.load_team_stats(files, metrics=["yards", "absent"])
    assert_rows_equal(
        valid,
        [(2025, 1, "A", "REG", 1, [None, None]), (2025, 2, "A", "REG", 2, [6.0, None])],
    )
    reasons = ["wrong_cell_count", "unusable_season", "unusable_week", "unusable_team"]
    assert_rows_equal(
        rejected.drop("line"),
        [(1, n, reason) for n, reason in enumerate(reasons, start=3)],
    )


def test_saved_downloads_preserve_ids_timestamps_and_lines(spark, tmp_path):
    files = table(
        spark,
        FILES_SCHEMA,
        [(-5, "schedules", LATE, "a,b\n1,2\r"), (2**40, "team_stats", EARLY, None)],
    )
    downloads.save_downloads(files, str(tmp_path / "files"))
    saved = downloads.read_downloads(spark, str(tmp_path / "files"))
    assert_rows_equal(saved.drop("body"), collect_rows(files.drop("body")))
    assert_rows_equal(
        downloads.infer_columns(saved), collect_rows(downloads.infer_columns(files))
    )


def test_direct_writes_to_mounted_dir_match_spark_writer_output(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, "schedules", LATE, "a,ö\n1,2"),
        (2, "../up", EARLY, ""),
        (3, None, EARLY, None),
    ]
    files = table(spark, FILES_SCHEMA, [*rows, rows[0]])
    mounted = tmp_path / "a mount"
    remote = tmp_path / "remote"
    downloads.save_downloads(
        table(spark, FILES_SCHEMA, [(9, "team_stats", EARLY, "earlier")]), str(mounted)
    )
    downloads.save_downloads(files, str(mounted))
    assert [path.name for path in mounted.glob("*/*/*")] == ["body.csv"] * 3
    assert (mounted / "_SUCCESS").exists()

    monkeypatch.setattr(downloads, "qualified", lambda _, path: f"hdfs:{path}")
    downloads.save_downloads(files, str(remote))
    assert_rows_equal(
        downloads.read_downloads(spark, str(mounted)),
        collect_rows(downloads.read_downloads(spark, str(remote))),
    )


def test_small_downloads_are_read_into_few_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    downloads.save_downloads(
        table(spark, FILES_SCHEMA, [(n, "schedules", LATE, "a\n1") for n in range(40)]),
        str(tmp_path),
    )
    partition_ids = collect_rows(
        downloads.read_downloads(spark, str(tmp_path)).select(F.spark_partition_id())
    )
    assert len(partition_ids) == 40 and len(
        set(partition_ids)
    ) <= get_shuffle_partitions(spark)


def make_key_value_table(spark, **values):
    return table(spark, "key string, value int", values.items())
