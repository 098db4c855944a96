import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formcast.llm.jobs import MIX_SETTINGS
from formcast.llm.mixing import mix_documents, plan_mix, compute_source_targets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_capped_allocation(sizes, weights, total, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        rate = Fraction(total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if rate * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 4)), max_size=6),
    st.integers(0, 400),
)
def test_source_targets_match_reference_allocation(sources, total):
    sizes, weights = (
        {i: source[field] for i, source in enumerate(sources)} for field in (0, 1)
    )
    assert compute_source_targets(
        sizes, weights, total, 2
    ) == reference_capped_allocation(sizes, weights, total, 2)


def make_rows():
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "", "￿", "𝔸", None], [5, 5, 1, 7, 4, 7], k=400)
    texts = [
        f" {random_text(rng, rng.randint(1, 60))}\n".replace("a ", "a\t\n")
        for _ in sources
    ]
    rows = list(zip(range(len(texts)), texts, sources))
    return [
        *rows,
        *rows[:9],
        *[(None, text, "a") for text in EDGE_CASE_TEXTS],
        (500, random_text(rng, 5_000), "B"),
        (501, "", "z"),
    ]


def test_fills_each_source_budget_exactly_in_sort_key_order(spark, many_slices):
    rows = make_rows()
    plan = (
        plan_mix(make_corpus(spark, rows, DOCS_SCHEMA), **MIX_SETTINGS)
        .orderBy("sort_key", F.desc("taken"))
        .collect()
    )
    assert_rows_equal(
        [(row.doc_id, row.source, row.size) for row in plan],
        [
            (doc_id, source, len(split_on_whitespace(text)))
            for doc_id, text, source in rows
        ],
    )
    sorted_sources = ["", "B", "a", "z", "￿", "𝔸", None]
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in sorted_sources
    }
    targets = reference_capped_allocation(
        sizes,
        dict(zip(sorted_sources, [3, 1, 2] * 3)),
        Fraction(3, 2) * sum(sizes.values()),
        2,
    )
    assert {
        int(targets[source] / sizes[source])
        for source in sorted_sources
        if sizes[source]
    } == {0, 1, 2}
    for source in sorted_sources:
        epochs, remaining = divmod(round(targets[source]), sizes[source] or 1)
        for row in (row for row in plan if row.source == source):
            assert (row.source_size, row.target) == (
                sizes[source],
                float(targets[source]),
            )
            assert row.taken == epochs * row.size + min(remaining, row.size)
            remaining -= min(remaining, row.size)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, make_rows(), DOCS_SCHEMA)
    plan = collect_rows(plan_mix(docs_df, **MIX_SETTINGS).select("doc_id", "taken"))
    assert_rows_equal(
        plan_mix(docs_df.repartition(7), **MIX_SETTINGS).select("doc_id", "taken"), plan
    )
    assert Counter(
        collect_rows(
            plan_mix(docs_df, **MIX_SETTINGS, seed=1).select("doc_id", "taken")
        )
    ) != Counter(plan)


def test_duplicate_rows_share_budget_and_spread_across_partitions(spark, many_slices):
    docs_df = spark.range(0, 4_000, 1, 40).selectExpr(
        "7 AS doc_id", "'ba ke li' AS text", "'a' AS source"
    )
    plan_df = plan_mix(docs_df, {"a": 1}, total_ratio=Fraction(3_001, 12_000)).select(
        "taken", F.spark_partition_id()
    )
    allocation_counts, partition_sizes = map(Counter, zip(*plan_df.collect()))
    assert allocation_counts == {3: 1_000, 1: 1, 0: 2_999}
    assert max(partition_sizes.values()) <= 1_000


def test_mixed_document_word_counts_match_plan(spark):
    docs_df = make_corpus(spark, make_rows(), DOCS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    mixed_df = mix_documents(docs_df, **MIX_SETTINGS)
    assert mixed_df.dtypes == docs_df.dtypes
    word_counts = Counter()
    originals = {(doc_id, text) for doc_id, text, _ in make_rows() if text}
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text)
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text in originals
        )
        word_counts[row.doc_id] += len(split_on_whitespace(row.text))
    assert word_counts == Counter(
        dict(
            collect_rows(
                plan_mix(docs_df, **MIX_SETTINGS).groupBy("doc_id").sum("taken")
            )
        )
    )


@pytest.mark.parametrize("n_words", [0, 6, 7, 15, 20])
def test_budget_cutoff_within_duplicate_rows(spark, n_words):
    docs_df = make_corpus(spark, [(7, "ba ke li", None)] * 5, DOCS_SCHEMA)
    mixed_df = mix_documents(
        docs_df, [1], total_ratio=Fraction(n_words, 15), max_epochs=2
    )
    expected_texts = [
        " ".join(["ba", "ke", "li"][: n_words - offset])
        for offset in range(0, n_words, 3)
    ]
    assert_rows_equal(mixed_df.select("text"), [(text,) for text in expected_texts])


def test_mixing_does_not_shuffle_document_payloads(spark, tmp_path, capsys):
    make_corpus(spark, make_rows(), DOCS_SCHEMA).write.parquet(f"{tmp_path}/docs")
    mix_documents(spark.read.parquet(f"{tmp_path}/docs"), **MIX_SETTINGS).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if re.search(r"\b(row|text)#", columns)
    ]


def test_per_source_weights_and_custom_size_column(spark):
    docs_df = make_corpus(
        spark,
        [(1, "", "a", 30), (2, "", "a", None), (3, "", "b", 10)],
        f"{DOCS_SCHEMA}, n_tokens int",
    )
    plan_df = plan_mix(docs_df, {"a": 1}, total_ratio=0.5, size=F.col("n_tokens"))
    assert_rows_equal(plan_df.select("doc_id", "taken"), [(1, 20), (2, 0), (3, 0)])
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets({"a": 1}, {"a": -1}, 1, 1)


def test_empty_input(spark):
    assert_rows_equal(
        mix_documents(make_corpus(spark, [], DOCS_SCHEMA), **MIX_SETTINGS), []
    )
