"""End-to-end tests of the full-table jobs on the sample data."""

import hashlib

import pytest

from formcast.llm import definitions, jobs
from tests.league import read_rows
from tests.llm.test_repeated_passages import by_hand as removed_by_hand
from tests.support import assert_rows_equal, run_sql, sample_data_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLASSES),
        (jobs.benchmark_leaks, definitions.BENCHMARK_LEAKS),
        (jobs.benchmark_search, definitions.BENCHMARK_SEARCH),
    ],
    ids=["near_duplicate_classes", "benchmark_leaks", "benchmark_search"],
)
def test_job_matches_reference_sql(spark, job, sql):
    data_dir = sample_data_dir("sf0.01")
    result_df, (expected_columns, expected_rows) = job(spark, data_dir), run_sql(
        sql, data_dir
    )
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


def test_repeated_passages_match_brute_force_reference(spark):
    data_dir = sample_data_dir("sf0.001")
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = []
    for doc_id, n_bytes, spans, cleaned_bytes in removed_by_hand(docs, 400):
        counts = (n_bytes, n_bytes - len(cleaned_bytes), len(spans))
        digest = hashlib.sha256(cleaned_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                bool(spans),
                cleaned_bytes.decode(errors="replace"),
            )
        )
    assert_rows_equal(jobs.repeated_passages(spark, data_dir), expected)
