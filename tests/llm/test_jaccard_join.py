import random

from formcast.llm import jaccard_join
from formcast.llm.components import connected_components
from formcast.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows_equal, collect_rows, table


def make_rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
        "a b c d e",
        "a a a a a a",
        "a a a a a a a",
    ]
    # Boundary cases: a Jaccard similarity of 8/10 exactly meets the 80% threshold; 8/11 falls below it.
    texts += [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in zip("ppqq", (12, 14, 12, 15))
    ]
    for n_words, cluster_size in ((30, 4), (60, 8), (100, 70), (5_000, 3)):
        original = random_text(rng, n_words)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 1 + n_words // 60))
            for _ in range(cluster_size)
        ]
    chain_words = random_text(rng, 120).split()
    shared_passage = random_text(rng, 60)
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 70, 4)]
    texts += [
        f"{random_text(rng, rng.randint(1, 20))} {shared_passage}" for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(20, 90))) for _ in range(30)]
    texts += [random_text(rng, 40) for _ in range(20)]
    return list(zip(rng.sample(range(-10, 1000), len(texts)), texts))


def by_hand(rows, min_percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= min_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels, prev_labels = [doc_id for doc_id, _ in rows], None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[j] for j in (i, *neighbours))
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (row[0], len(shingles), label, len(neighbours))
        for row, shingles, label, neighbours in zip(
            rows, shingle_sets, labels, adjacency
        )
    ]


def compute_components(spark, rows, min_percent=80):
    components_df = similarity_classes(make_corpus(spark, rows), min_percent)
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def test_components_and_link_counts_match_brute_force_reference(spark):
    rows = make_rows() + make_rows()[20:24]
    assert_rows_equal(compute_components(spark, rows), by_hand(rows, 80))


def test_split_buckets_and_salted_joins_preserve_all_links(
    spark, beyond_bounds, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 8)
    assert_rows_equal(
        compute_components(spark, make_rows(), 65), by_hand(make_rows(), 65)
    )


def test_empty_input(spark):
    assert_rows_equal(compute_components(spark, []), [])


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (random_text(rng, 200) for _ in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, replace_random_words(rng, text_a, 1)),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (8, None),
        (9, None),
    ]
    docs_df = make_corpus(spark, [*rows, (3, text_c), (3, text_c.upper())])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "lower(text)"),
        [(5, text_a), (None, text_b), (8, None), (9, None), (3, text_c)],
    )


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    edges = [
        *[(n, n + 1) for n in range(150)],
        *[(1000, n) for n in range(1000, 1100)],
        (5000, 5000),
    ]
    component_by_node = dict(
        collect_rows(connected_components(table(spark, "a long, b long", edges)))
    )
    assert sorted(component_by_node) == [*range(151), *range(1000, 1100)]
    assert (
        len({(node < 1000, component) for node, component in component_by_node.items()})
        == len(set(component_by_node.values()))
        == 2
    )
