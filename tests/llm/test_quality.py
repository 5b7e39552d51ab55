"""Tests for quality counts and Kneser-Ney scores against references, and perplexity filtering."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from starloom.llm.copies import with_weights
from starloom.llm.kneser_ney import KneserNeyModel
from starloom.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from starloom.llm.rows import with_language
from starloom.runtime import pin_columnar
from tests.helpers import assert_same_rows, session_settings, shuffled_bytes
from tests.llm.corpus import (
    documents,
    numbered_rows,
    edge_case_rows,
    generate_text,
    words,
)


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(tokens) < 50 or 2 * len(repeated) > len(tokens)


def padded_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode().lower() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney(counts):
    """Build a Kneser-Ney function for P(last symbol | prefix) from n-gram counts of one order."""
    if not any(counts):
        return lambda ngram: 1 / 256
    lower_order = reference_kneser_ney(Counter(ngram[1:] for ngram in counts))
    n = Counter(counts.values())
    discounts = [0, 0.5, 1, 1.5]
    for k in (1, 2, 3):
        if n[k] and n[1] + n[2]:
            estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            discounts[k] = estimate if 0 < estimate < k else discounts[k]
    totals, backoff_mass = Counter(), Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        if not totals[ngram[:-1]]:
            return lower_order(ngram[1:])
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (
            discounted_count + backoff_mass[ngram[:-1]] * lower_order(ngram[1:])
        ) / totals[ngram[:-1]]

    return probability


def test_saved_model_matches_reference_on_seen_and_unseen_texts(spark, tmp_path):
    train_rows = edge_case_rows(300) + numbered_rows(
        [generate_text(n, 80, "fr") for n in range(9)], "fr"
    )
    eval_rows = [
        *train_rows,
        (7001, "Quite unseen ŧext", "en", "web"),
        (7002, "abc", "new", "web"),
    ]
    counts = defaultdict(Counter)
    for _, text, lang, _ in train_rows:
        counts[lang].update(padded_ngrams(text, 4))
    models = {lang: reference_kneser_ney(counts[lang]) for _, _, lang, _ in eval_rows}
    assert sum(
        models["en"](b" th" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    KneserNeyModel.fit(documents(spark, train_rows)).save(str(tmp_path / "model"))
    scores_df = KneserNeyModel.load(spark, str(tmp_path / "model")).score(
        documents(spark, eval_rows)
    )
    expected = [
        sum(math.log10(models[r[2]](ngram)) for ngram in padded_ngrams(r[1], 4))
        for r in eval_rows
    ]
    actual = [row.log10_probability for row in scores_df.collect()]
    assert sorted(actual) == pytest.approx(sorted(expected), rel=1e-4)


@pytest.fixture(scope="module")
def mixed_rows():
    """Return clean text in two languages, gibberish, overly predictable text and edge cases."""
    rng = random.Random(1)
    gibberish = " ".join("".join(rng.choices("qxzjkvw#%", k=9)) for _ in range(80))
    predictable = " ".join(
        rng.choices("th er on an re he in ed nd ha at es".split(), k=80)
    )
    return [
        *(
            (n, generate_text(n, 120, lang), lang, "web")
            for n, lang in enumerate(["en", "fr"] * 40)
        ),
        (500, gibberish, "en", "web"),
        (501, predictable, "en", "web"),
        (502, "to be or\n" * 30 + "\n \n \n", "en", "web"),
        *edge_case_rows(),
    ]


def test_counts_are_exact_and_only_outliers_are_rejected(spark, mixed_rows):
    results = evaluate_quality(documents(spark, mixed_rows)).collect()
    columns = ("doc_id", *COUNT_COLUMNS, "base_failed")
    expected = [(row[0], *reference_quality_counts(row[1])) for row in mixed_rows]
    assert_same_rows([[row[name] for name in columns] for row in results], expected)

    by_id = {row.doc_id: row for row in results}
    assert all(by_id[doc_id].kept for doc_id in range(80))
    assert by_id[500].log10_perplexity > by_id[500].upper and not by_id[500].kept
    assert by_id[501].log10_perplexity < by_id[501].lower and not by_id[501].kept
    assert all(row.kept is False for row in results if row.base_failed)
    french_scores = [
        row.log10_perplexity
        for row in results
        if row.lang == "fr" and not row.base_failed
    ]
    band_center = math.sqrt(by_id[1].lower * by_id[1].upper)
    assert band_center == pytest.approx(statistics.median(french_scores), rel=1e-3)


@pytest.mark.parametrize("edits", [0, 3])
def test_duplicate_group_is_weighted_as_one_document(spark, edits):
    """All languages share the same base texts; duplicates are none, a third or most of the rows."""
    rng, rows = random.Random(2), []
    for lang, num_copies in {"none": 1, "third": 20, "most": 1000}.items():
        texts = [generate_text(seed, 190) for seed in range(40)]
        for _ in range(num_copies):
            tokens = generate_text(99, 190).split()
            for i in rng.sample(range(190), edits):
                tokens[i] = generate_text(rng.random(), 1)
            texts.append(" ".join(tokens))
        rows += numbered_rows(texts, lang)
    results = evaluate_quality(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    clean_rows = [row for row in results if row.doc_id < 40]
    assert Counter(row.lang for row in clean_rows if row.kept) == {
        "none": 40,
        "third": 40,
        "most": 40,
    }
    baseline = {
        row.doc_id: (row.log10_perplexity, row.upper)
        for row in clean_rows
        if row.lang == "none"
    }
    for row in clean_rows:
        expected = pytest.approx(baseline[row.doc_id], rel=5e-3 if edits else 1e-6)
        assert (row.log10_perplexity, row.upper) == expected


def test_weight_join_does_not_shuffle_non_duplicate_texts(spark):
    # Use random hex strings so that compression cannot hide the shuffle size.
    texts = [random.Random(seed).randbytes(2000).hex() for seed in range(500)]
    docs = pin_columnar(with_language(documents(spark, numbered_rows(texts))))
    weights_df = docs.filter("doc_id < 20").selectExpr(
        "language", "text_hash", "0.5D AS weight"
    )

    def apply_and_check_weights():
        expected = [
            (text, 0.5 if doc_id < 20 else 1.0) for doc_id, text in enumerate(texts)
        ]
        assert_same_rows(
            with_weights(docs, weights_df).select("text", "weight"), expected
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert shuffled_bytes(spark, apply_and_check_weights) < sum(map(len, texts)) / 4


def test_filter_preserves_columns_and_applies_custom_bands(spark):
    rows = [*edge_case_rows(100), (1, generate_text(1, 90, "fr"), "fr", "web")]
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs, bands={"en": (0, 99), "fr": (0, 0.1)})
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        row
        for row in rows
        if row[2] != "fr" and not reference_quality_counts(row[1])[-1]
    ]
    assert_same_rows([row[:4] for row in filtered_df.collect()], expected)


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
