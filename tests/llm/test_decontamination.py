import random
import re

import duckdb
import pytest

from formcast.llm.decontamination import decontaminate, find_benchmark_items
from formcast.llm.definitions import BENCHMARK_LEAKS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def make_docs_and_items():
    rng = random.Random(1)
    item_texts = [
        random_text(rng, n_words)
        for n_words in (5, 6, 9, 14, 14, 20, 21, 36, 37, 60, 300)
    ]
    items = [
        *enumerate(item_texts),
        (3, item_texts[3]),
        (3, item_texts[5]),
        (None, item_texts[6]),
    ]
    items += [(20, None), (21, "?!"), (22, "two words")]
    doc_texts = [
        *EDGE_CASE_TEXTS,
        "Two words!",
        "more than two words",
        item_texts[0],
        f"{random_text(rng, 30_000)} {item_texts[2]} {item_texts[3]}",
    ]
    for item_text in item_texts * 6:
        words = replace_random_words(rng, item_text, rng.randint(0, 2)).split()
        leak = rng.choice([" ", ",\n"]).join(words[rng.randint(0, len(words) // 4) :])
        doc_texts.append(
            f"{random_text(rng, rng.randint(0, 200))} {rng.choice([leak, leak.upper()])}. {random_text(rng, 5)}"
        )
    return [*enumerate(doc_texts), (10, item_texts[0]), (None, item_texts[1])], items


def shingles(text, width=5):
    words = re.findall(r"\w+", (text or "").lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def by_hand(docs, items, min_percent):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    for doc_id, text in docs:
        doc_shingles = {
            shingle for width in range(1, 6) for shingle in shingles(text, width)
        }
        overlaps = [
            (item_id, len(item_shingles & doc_shingles), len(item_shingles))
            for item_id, item_shingles in shingled_items
        ]
        matches = [
            (item_id, n_shared / size)
            for item_id, n_shared, size in overlaps
            if 100 * n_shared >= min_percent * size
        ]
        item_ids = sorted(
            {item_id for item_id, _ in matches},
            key=lambda item_id: (item_id is not None, item_id),
        )
        yield doc_id, bool(matches), item_ids, max(
            (containment for _, containment in matches), default=0.0
        )


@pytest.mark.parametrize("min_percent", [80, 45])
def test_search_matches_brute_force_reference(spark, min_percent):
    docs, items = make_docs_and_items()
    expected = list(by_hand(docs, items, min_percent))
    assert any(0 < row[-1] < 1 for row in expected)
    assert_rows_equal(
        find_benchmark_items(
            make_corpus(spark, docs),
            make_corpus(spark, items, ITEMS_SCHEMA),
            min_percent,
        ),
        expected,
    )


def test_decontaminate_keeps_clean_rows_and_all_columns_without_broadcast(
    spark, beyond_bounds
):
    docs, items = make_docs_and_items()
    clean_df = decontaminate(
        make_corpus(spark, docs), make_corpus(spark, items, ITEMS_SCHEMA)
    )
    assert clean_df.columns == make_corpus(spark, docs).columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [doc for doc, row in zip(docs, by_hand(docs, items, 80)) if not row[1]],
    )


def test_finds_short_items_in_longer_documents(spark):
    # Synthetic benchmark items and documents.
    items = [
        (1, "zu"),
        (2, "ba ke"),
        (3, "li mo nu"),
        (4, "ra se ti vo"),
        (5, "雨山，川木"),
    ]
    item_ids_by_text = {
        "a b c d e f Zu": [1],
        "BA, ke a b c li mo nu d": [2, 3],
        "a b ra se ti vo": [4],
        "a ba ke": [2],
        "日。月。雨山，川木。火。水": [5],
        "日月雨山川木火水zu": [1, 5],
        "日月雨山火川木": [],
        "zuzu ke ba li mo a nu ra se ti": [],
    }
    docs = list(enumerate(item_ids_by_text))
    expected = [
        (doc_id, bool(ids), ids, float(bool(ids)))
        for doc_id, ids in enumerate(item_ids_by_text.values())
    ]
    assert_rows_equal(
        find_benchmark_items(
            make_corpus(spark, docs), make_corpus(spark, items, ITEMS_SCHEMA)
        ),
        expected,
    )
    with duckdb.connect() as conn:
        for table_name, id_column, rows in (
            ("documents", "doc_id", docs),
            ("benchmark", "item_id", items),
        ):
            conn.execute(
                f"CREATE TABLE {table_name} ({id_column} bigint, text varchar)"
            )
            conn.executemany(f"INSERT INTO {table_name} VALUES (?, ?)", rows)
        assert sorted(conn.execute(BENCHMARK_LEAKS).fetchall()) == expected


def test_empty_tables(spark):
    rows = [(1, "a b c d e")]
    assert_rows_equal(
        find_benchmark_items(
            make_corpus(spark, rows), make_corpus(spark, [], ITEMS_SCHEMA)
        ),
        [(1, False, [], 0.0)],
    )
    assert_rows_equal(
        find_benchmark_items(
            make_corpus(spark, []), make_corpus(spark, rows, ITEMS_SCHEMA)
        ),
        [],
    )
