"""Quality filters: two count-based rules and a per-language n-gram perplexity band."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from starloom.llm.arrays import (
    distinct,
    count_prior_occurrences,
    extend,
    list_sums,
    parent_indices,
)
from starloom.llm.copies import compute_duplicate_weights, with_weights
from starloom.llm.kneser_ney import KneserNeyModel, log10_probabilities
from starloom.llm.rows import filter_by_decisions
from starloom.llm.texts import UTF8_CONTINUATION, Texts, hash_shingles, iter_text_chunks
from starloom.operators.joins import lookup
from starloom.runtime import pin, pin_columnar

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_REPEAT_WINDOW = 3
# percentile() requires integer frequencies, so weights are scaled to millionths.
_WEIGHT_UNITS = 10**6

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    spread: float = 1.25,
    bands: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it.

    Returns one row per row of ``docs``, with ``doc_id`` and:

    - ``n_words`` and ``word_chars``: counts of words (split on ASCII whitespace) and their code points;
    - ``n_symbols``: number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a trigram that repeats within the text;
    - ``base_failed``: whether the document has under 50 words, or over half of them are repeated;
    - ``kept``: whether it passes those rules and falls within its language's perplexity band;
    - ``lang``, per-word ``log10_perplexity``, the band's ``lower`` and ``upper`` bounds, and
      ``text_hash``, which distinguishes rows with the same id.

    ``model`` defaults to one fitted on ``docs``. A language's band runs from ``median / spread`` to
    ``median * spread``, so that nothing is dropped from a clean corpus; ``bands`` overrides it. The
    median is accurate to four significant digits and covers all documents that pass the count-based
    rules; a language with no such documents has no band. Both bounds are inclusive.

    In the median and the default model, a group of exact or near duplicates has roughly the weight
    of one document (see ``compute_duplicate_weights``), so that it cannot skew the band.

    Null text is treated as empty and fails. A null language forms its own group. Null and duplicate
    ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    weights = compute_duplicate_weights(docs)
    metrics = pin_columnar(
        _compute_metrics(docs, model or KneserNeyModel.fit(docs, weights=weights))
    )
    medians = pin(_weighted_medians(with_weights(metrics, weights)))
    lower = col("median") / spread
    upper = col("median") * spread
    for lang, (low, high) in (bands or {}).items():
        lower = when(col("lang") == lang, float(low)).otherwise(lower)
        upper = when(col("lang") == lang, float(high)).otherwise(upper)
    return lookup(metrics, medians, ["language"], "doc_id, text_hash").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & col("log10_perplexity").between(lower, upper)).alias(
            "kept"
        ),
        "lang",
        "log10_perplexity",
        lower.alias("lower"),
        upper.alias("upper"),
        "text_hash",
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return filter_by_decisions(docs, evaluate_quality(docs, **options).filter("kept"))


def _compute_metrics(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    order = model.order
    passthrough_cols = ("doc_id", "text_hash", "lang", "language")

    def compute_block_metrics(block: pa.Table, entries: np.ndarray) -> dict:
        counts = np.hstack(
            [
                _compute_text_counts(Texts.of(chunk["text"]))
                for chunk in iter_text_chunks([block])
            ]
        )
        neg_log_probs = -log10_probabilities(block, entries, order)
        return (
            {name: block[name] for name in passthrough_cols}
            | dict(zip(COUNT_COLUMNS, counts))
            | {"log10_perplexity": neg_log_probs / (counts[0] + 1)}
        )

    schema = f"""doc_id bigint, text_hash bigint, lang string, language bigint,
                 {", ".join(f"{name} bigint" for name in COUNT_COLUMNS)}, log10_perplexity double"""
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        model.attach(docs)
        .apply(compute_block_metrics, schema)
        .withColumn("base_failed", expr(failure_condition))
    )


def _compute_text_counts(texts: Texts) -> np.ndarray:
    """Return a matrix with one row per metric in ``COUNT_COLUMNS`` and one column per text."""
    words = texts.words()
    word_chars = list_sums(words.ends - words.starts, words.bounds) - texts.count(
        UTF8_CONTINUATION
    )

    lines = texts.runs(_NOT_NEWLINE)
    first_word_idx, end_word_idx = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    has_word = first_word_idx < end_word_idx
    is_duplicate_line = has_word & (
        count_prior_occurrences(texts.hashes(lines), lines.bounds) > 0
    )

    hashes, windows = hash_shingles(texts.hashes(words), words.bounds, _REPEAT_WINDOW)
    _, inverse = distinct(extend(hashes, parent_indices(windows.bounds)))
    repeated_starts = windows.starts[np.bincount(inverse)[inverse] > 1]
    is_repeated_word = np.zeros(len(words.starts), bool)
    is_repeated_word[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    return np.stack(
        [
            words.counts,
            word_chars,
            texts.count(_SYMBOLS),
            list_sums(is_duplicate_line, lines.bounds),
            list_sums(is_repeated_word, words.bounds),
        ]
    )


def _weighted_medians(metrics: DataFrame) -> DataFrame:
    """Compute each language's weighted median from a histogram that does not grow with the corpus."""
    bin_width = expr("power(10, floor(log10(log10_perplexity)) - 3)")
    rounded = (F.round(col("log10_perplexity") / bin_width) * bin_width).alias("value")
    count = expr(f"greatest(bigint(round(sum(weight) * {_WEIGHT_UNITS})), 1) AS count")
    histogram = (
        metrics.filter("NOT base_failed").groupBy("language", rounded).agg(count)
    )
    return histogram.groupBy("language").agg(
        expr("percentile(value, 0.5, count) AS median")
    )
