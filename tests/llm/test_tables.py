import os
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from formcast.llm.tables import (
    collect_bounded,
    with_digest,
    materialize_parquet,
    tidy,
    exclude_documents,
)
from tests.support import assert_rows_equal, collect_rows


def test_tidy_deletes_only_its_own_intermediate_tables(spark, tmp_path):
    paths = {}

    def record_path(name, df):
        paths[name] = urlsplit(df.inputFiles()[0]).path
        return df

    @tidy
    def inner(df):
        return record_path("working", materialize_parquet(df))

    @tidy
    def outer(df):
        return record_path(
            "named",
            materialize_parquet(record_path("inner", inner(df)), f"{tmp_path}/named"),
        )

    assert_rows_equal(
        record_path(
            "result", outer(record_path("given", materialize_parquet(spark.range(2))))
        ),
        [(0,), (1,)],
    )
    assert {name for name, path in paths.items() if os.path.exists(path)} == {
        "given",
        "named",
        "result",
    }


def test_duplicates_do_not_skew_partitions_when_exclusions_cannot_be_broadcast(
    spark, beyond_bounds, many_slices
):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id < 10, NULL, 'a copy') AS text", "map(1, id) AS key"
    )
    filtered_df = exclude_documents(
        docs, with_digest(docs.filter("doc_id = 0")).select("digest")
    )
    assert filtered_df.dtypes == docs.dtypes
    partition_ids, doc_ids = zip(
        *collect_rows(filtered_df.select(F.spark_partition_id(), "doc_id"))
    )
    assert sorted(doc_ids) == list(range(10, 2000))
    assert max(Counter(partition_ids).values()) < 400


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "sources")) == 3
    with pytest.raises(ValueError, match="more than 2 sources"):
        collect_bounded(spark.range(3), 2, "sources")
