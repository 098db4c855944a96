import math
import random
import statistics
import string
from collections import Counter, defaultdict
from functools import cache

import pytest

from formcast.llm import jobs, kneser_ney, weight_store
from formcast.llm.kneser_ney import (
    ModelSettings,
    deduplicate_texts,
    fit_kneser_ney,
    compute_log_perplexities,
)
from formcast.llm.quality import (
    COUNT_COLUMNS,
    PerplexityBands,
    drop_low_quality,
    judge_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_words,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

DOCS_SCHEMA = "doc_id long, text string, lang string"
SMALL = ModelSettings(min_gram_count=2)


def random_zipf_text(rng, vocabulary, n_words):
    """Generate synthetic text whose word frequencies follow Zipf's law."""
    return " ".join(
        rng.choices(
            vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=n_words
        )
    )


class ReferenceKneserNeyModel:
    """Reference implementation of an interpolated modified Kneser-Ney trigram model for one language."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in split_on_whitespace(text)}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        self.times = Counter(
            gram[n:] for gram in counts.elements() for n in range(len(gram))
        )
        for order in (3, 2):
            counts.update([gram[1:] for gram in counts if len(gram) == order])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for gram, n in counts.items():
            self.followers[gram[:-1]][gram[-1]] = n
        for order in (1, 2, 3):
            n = Counter(count for gram, count in counts.items() if len(gram) == order)
            self.discounts[order] = [0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[order] = (
                    estimated if min(estimated) > 0 else self.discounts[order]
                )

    def grams(self, text):
        tokens = [" begin", *split_on_whitespace(text), " end"]
        return [tuple(tokens[max(0, n - 2) : n + 1]) for n in range(1, len(tokens))]

    @cache
    def prob(self, gram):
        backoff_prob = (
            self.prob(gram[1:]) if len(gram) > 1 else 1 / (len(self.known) + 2)
        )
        counts = self.followers.get(gram[:-1])
        min_count = SMALL.min_gram_count if len(gram) > 1 else 1
        if not counts:
            return backoff_prob
        unpruned = {
            word: n
            for word, n in counts.items()
            if self.times[(*gram[:-1], word)] >= min_count
        }
        unpruned |= {word: n for word, n in counts.items() if len(gram) == 2 and n > 1}
        discounted = {
            word: n - self.discounts[len(gram)][min(n, 3) - 1]
            for word, n in unpruned.items()
        }
        total = sum(counts.values())
        return (
            discounted.get(gram[-1], 0) / total
            + (1 - sum(discounted.values()) / total) * backoff_prob
        )

    def log_prob(self, text, order):
        return sum(math.log(self.prob(gram[-order:])) for gram in self.grams(text))


def layout_of(text):
    return " ".join(
        "slot" if word.strip(string.punctuation) else word
        for word in split_on_whitespace(text)
    )


def wording_of(text):
    return " ".join(
        word for word in split_on_whitespace(text) if word.strip(string.punctuation)
    )


def make_reference_scorer(texts):
    """Fit reference models on distinct texts and return a function computing trigram and unigram log perplexity."""
    wording_model = ReferenceKneserNeyModel([*map(wording_of, texts)])
    layout_model = ReferenceKneserNeyModel([*map(layout_of, texts)])

    def log_perplexity(text, order):
        log_prob = wording_model.log_prob(
            wording_of(text), order
        ) + layout_model.log_prob(layout_of(text), order)
        return -log_prob / (len(split_on_whitespace(wording_of(text))) + 1)

    return lambda text: (log_perplexity(text, 3), log_perplexity(text, 1))


def test_perplexities_match_reference_for_in_memory_and_sharded_models(
    spark, beyond_bounds, monkeypatch
):
    rng = random.Random(1)
    vocabulary = random_words(rng, 300)
    vocabulary[3:3] = ["|", "--", "é."]
    texts = {
        lang: {random_zipf_text(rng, vocabulary, rng.randint(0, 90)) for _ in range(25)}
        for lang in ("aa", None)
    }
    texts["tiny"] = {"x x"}
    rows = [
        (0, text, lang) for lang, lang_texts in texts.items() for text in lang_texts
    ]
    monkeypatch.setattr(kneser_ney, "_SAMPLED_SHARE", 0.5)
    train_df = deduplicate_texts(make_corpus(spark, rows + rows[:5] * 3, DOCS_SCHEMA))
    model = fit_kneser_ney(train_df, SMALL)
    assert model.weights.n_shards > 1 and not model.weights.n_remote

    wording_model = ReferenceKneserNeyModel([*map(wording_of, texts["aa"])])
    next_words = [*wording_model.known, " unseen", " end"]
    assert sum(
        wording_model.prob((*vocabulary[:2], word)) for word in next_words
    ) == pytest.approx(1)

    rows += [
        (0, text, lang)
        for lang in texts
        for text in ("never seen", random_zipf_text(rng, vocabulary, 50))
    ]
    eval_df = deduplicate_texts(
        make_corpus(spark, [*rows, (0, "a", "unknown")], DOCS_SCHEMA)
    )
    scores_df = compute_log_perplexities(eval_df, model)
    scorers = {
        lang: make_reference_scorer(lang_texts) for lang, lang_texts in texts.items()
    }
    expected = [(lang, text, *scorers[lang](text)) for _, text, lang in rows]
    assert_rows_equal(
        eval_df.join(scores_df, "digest").drop("digest"), expected, tolerance=1e-5
    )

    monkeypatch.setattr(kneser_ney, "_SAMPLED_SHARE", 0.0)
    monkeypatch.setattr(weight_store, "RESIDENT_BYTES", 2**10)
    monkeypatch.setattr(weight_store, "FILTER_BYTES", 2**8)
    sharded_model = fit_kneser_ney(train_df, SMALL)
    assert sharded_model.weights.n_remote > 500
    assert_rows_equal(
        compute_log_perplexities(eval_df, sharded_model),
        collect_rows(scores_df),
        tolerance=0,
    )


def test_large_vocabulary_distinguishes_rare_words_from_unseen_words(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(20_000)]
    rows = [
        (0, " ".join(rng.sample(vocab, len(vocab))), "aa")
        for vocab in [words] * 3 + [words[:10_000]] * 3
    ]
    model = fit_kneser_ney(
        deduplicate_texts(
            make_corpus(spark, [*rows, (0, "w1 once w2", "aa")], DOCS_SCHEMA)
        )
    )
    probes = [f"? {word} ?" for word in ("w5", "w15000", "once", "never")]
    eval_df = deduplicate_texts(
        make_corpus(spark, [(0, text, "aa") for text in probes], DOCS_SCHEMA)
    )
    scores = dict(
        collect_rows(
            compute_log_perplexities(eval_df, model)
            .join(eval_df, "digest")
            .select("text", "log_perplexity")
        )
    )
    assert all(
        scores[likelier] < scores[rarer] for likelier, rarer in zip(probes, probes[1:])
    )


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    windows = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeat = len(
        {
            n + shift
            for n, window in enumerate(windows)
            if counts[window] > 1
            for shift in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_quality_counts_and_perplexity_bands(spark):
    rng = random.Random(2)
    vocabularies = {"wide": random_words(rng, 3_000), None: random_words(rng, 60)}
    clean = [
        (random_zipf_text(rng, vocab, rng.randint(30, 400)), lang)
        for lang, vocab in vocabularies.items()
        for _ in range(80)
    ]
    duplicated = random_zipf_text(rng, vocabularies["wide"], 300)
    clean += [(duplicated, "wide")] * 60 + [
        (replace_random_words(rng, duplicated, 2), "wide") for _ in range(4)
    ]
    clean.append((random_zipf_text(rng, vocabularies["wide"], 30_000), "wide"))
    noise = (" ".join(f"#{rng.random()}" for _ in range(300)), "wide")
    low_entropy = (" ".join(rng.choices(vocabularies["wide"][:9], k=200)), "wide")
    at_repeat_limit = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "é\n \né\n \né\r\né\n\n<&>",
        "a a a a a a",
        at_repeat_limit,
        at_repeat_limit.replace(" 7 ", " "),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [noise, low_entropy, *clean, *[(text, "odd") for text in edge_cases]]
        )
    ]
    rows += [rows[5], (None, *rows[6][1:])]

    docs = make_corpus(spark, rows, DOCS_SCHEMA)
    model = fit_kneser_ney(deduplicate_texts(docs))
    quality_df = judge_quality(docs, model=model)
    assert_rows_equal(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(n, *reference_counts(text)) for n, text, _ in rows],
    )
    results = {row.doc_id: row for row in quality_df.collect()}
    assert (
        results[0].perplexity > results[0].max_perplexity
        and results[1].perplexity < results[1].min_perplexity
    )
    assert {n for n, row in results.items() if row.kept == row.base_failed} == {0, 1}
    assert results[100].max_perplexity < results[2].perplexity

    filtered_df = drop_low_quality(docs, model=model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"),
        [row for row in rows if results[row[0]].kept],
    )


def reference_filter_decisions(texts, bands=PerplexityBands()):
    """Yield each distinct text of one language and whether it passes the quality filter."""
    score = make_reference_scorer(texts)
    rows = [
        (
            text,
            *score(text),
            math.sqrt(len(split_on_whitespace(text)) + 1),
            reference_counts(text)[-1],
        )
        for text in texts
    ]
    baseline = [
        (trigram, unigram, sqrt_len)
        for _, trigram, unigram, sqrt_len, failed in rows
        if not failed and trigram >= unigram / 2
    ]
    median = statistics.median(round(trigram, 2) for trigram, _, _ in baseline)
    gain = statistics.median(
        round(unigram - trigram, 2) for trigram, unigram, _ in baseline
    )
    robust_std = (
        statistics.median(
            round(abs(trigram - median) * sqrt_len, 2)
            for trigram, _, sqrt_len in baseline
        )
        / 0.6745
    )
    for text, trigram, unigram, sqrt_len, failed in rows:
        margin = bands.n_errors * robust_std / sqrt_len
        lower = median - margin - math.log(bands.lower_ratio)
        upper = median + margin + math.log(bands.upper_ratio)
        is_low_entropy = trigram < lower and unigram - gain < median - margin
        is_in_band = (
            unigram - gain <= upper
            if trigram < unigram / 2
            else trigram <= upper and not is_low_entropy
        )
        yield text, is_in_band and not failed


def test_filter_keeps_clean_text_and_drops_junk_despite_near_duplicates(spark):
    # The junk and near-duplicate texts are synthetic.
    rng = random.Random(4)
    vocabulary = random_words(rng, 2_000)
    clean = [
        random_zipf_text(rng, vocabulary, rng.randint(100, 300)) for _ in range(120)
    ]
    original = random_zipf_text(rng, vocabulary, 200)
    passage = random_zipf_text(rng, vocabulary, 150)
    near_duplicates = [
        passage,
        *[replace_random_words(rng, original, 2) for _ in range(150)],
    ]
    near_duplicates += [
        f"{random_zipf_text(rng, vocabulary, 20 * n)} {passage}" for n in range(1, 20)
    ]
    table_text, noise = (
        separator.join(f"{rng.random()}" for _ in range(100))
        for separator in (" | ", "$$$ ")
    )
    junk = [
        table_text,
        *[replace_random_words(rng, noise, 1) for _ in range(15)],
        " ".join(rng.choices(vocabulary[:9], k=200)),
    ]
    docs = make_corpus(
        spark,
        [(n, text, "aa") for n, text in enumerate(clean + near_duplicates + junk)],
        DOCS_SCHEMA,
    )

    quality_df = judge_quality(
        docs, model=fit_kneser_ney(deduplicate_texts(docs), SMALL)
    )
    decisions = dict(
        collect_rows(
            quality_df.join(docs.select("doc_id", "text"), "doc_id").select(
                "text", "kept"
            )
        )
    )
    assert decisions == dict(
        reference_filter_decisions({*clean, *near_duplicates, *junk})
    )
    assert {text for text, passed in decisions.items() if not passed} == set(junk)


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(judge_quality(make_corpus(spark, [], DOCS_SCHEMA)), [])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_filter_decisions_agree_with_sample_labels(spark, scale):
    data_dir = sample_data_dir(scale)
    labelled_df = jobs.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    decisions_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    pass_rates = dict(collect_rows(decisions_df.groupBy("quality").avg("kept")))
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.3
