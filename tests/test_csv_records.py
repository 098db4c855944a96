"""Tests for splitting large CSV files with quoted line breaks across tasks. All files are synthetic."""

import csv
import random
from datetime import UTC, datetime

import pytest

from formcast.sources.csv_records import split_records
from formcast.sources.csv_tables import csv_faults, read_csv_table, write_csv_table
from tests.support import assert_rows_equal, collect_rows, table

SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}
# A single field that spans several file splits and contains lines that look like CSV records.
LONG_NOTE = '7,""x"",1.5\n\n' * 500


def make_notes(alphabet, n_notes=300):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(n_notes)
    ]


def write_external_csv(path, rows, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "the note", "x.y"), *rows]
        )
    return str(path)


def test_round_trip_preserves_all_characters(spark, tmp_path, configure):
    texts = [
        *make_notes(' a,"\\\r\n\n\t#\0雨\N{BYTE ORDER MARK}'),
        LONG_NOTE,
        None,
        "NA",
        "\r",
        "a\r\nb",
        "y" * 7000,
    ]
    rows = [
        (text, datetime(2026, 1, 1, 2, 3, 4, n, UTC), text)
        for n, text in enumerate(texts)
    ]
    write_csv_table(
        table(spark, "record string, at timestamp, file string", rows).repartition(2),
        str(tmp_path),
    )
    configure(SMALL_BLOCK_SETTINGS)
    loaded_df = read_csv_table(spark, str(tmp_path))
    assert not [file for file in loaded_df.inputFiles() if file.endswith(".csv")]
    assert_rows_equal(loaded_df, rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_matches_unsplit_schema_and_rows(
    spark, tmp_path, configure, line_end
):
    texts = [*make_notes(["a", ",", '"', line_end]), LONG_NOTE]
    rows = [(n, note, n / 4 if n % 7 else "NA") for n, note in enumerate(texts)]
    write_external_csv(tmp_path / "one.csv", [*rows, (), ()], line_end)
    write_external_csv(tmp_path / "two.csv", [*rows[:5], (), *rows[:5]], line_end)
    write_external_csv(tmp_path / "three.csv", [], line_end)
    unsplit_df = read_csv_table(spark, str(tmp_path))
    expected = collect_rows(unsplit_df)
    configure(SMALL_BLOCK_SETTINGS)
    split_df = read_csv_table(spark, str(tmp_path))
    assert not [file for file in split_df.inputFiles() if file.endswith(".csv")]
    assert (
        split_df.dtypes
        == unsplit_df.dtypes
        == [("n", "int"), ("the note", "string"), ("x.y", "double")]
    )
    assert len(expected) == len(rows) + 10
    assert_rows_equal(split_df, expected)


def test_split_read_preserves_error_record_numbers_and_rejects_mismatched_header(
    spark, tmp_path, configure
):
    configure(SMALL_BLOCK_SETTINGS)
    rows = [
        (n, LONG_NOTE if n == 200 else "a\nb", "?" if n in (1, 200, 201) else n)
        for n in range(1, 400)
    ]
    path = write_external_csv(tmp_path / "notes.csv", [*rows, (400, "c\nd")])
    errors_df = csv_faults(spark, path, "N int, `the note` string, `x.y` double").drop(
        "file"
    )
    parse_errors = [(n, "x.y", "unreadable", "?") for n in (1, 200, 201)]
    assert_rows_equal(errors_df, [*parse_errors, (400, "", "cell_count", '400,"c\nd"')])
    with pytest.raises(ValueError, match="header of .*notes.csv"):
        read_csv_table(spark, path, "`the note` string, n int, `x.y` double")


@pytest.mark.parametrize(
    "last_lines", ["1,5'11\"\n2,6'2\"\n", '1,x\n2,"never closed\n']
)
def test_malformed_quotes_fall_back_to_single_task_without_losing_records(
    spark, tmp_path, configure, last_lines
):
    configure(SMALL_BLOCK_SETTINGS)
    (path := tmp_path / "notes.csv").write_text(
        "n,note\n" + '0,"a\nb"\n' * 600 + last_lines
    )
    assert split_records(spark, str(path)) is None
    assert_rows_equal(
        read_csv_table(spark, str(path), "n int, note string").groupBy("n").count(),
        [(0, 600), (1, 1), (2, 1)],
    )
