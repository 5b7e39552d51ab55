"""An interpolated, modified Kneser-Ney n-gram model for each language (Chen and Goodman, 1998).

The symbols are a text's UTF-8 bytes with A-Z lowercased, followed by one end symbol. A byte-level
model needs no vocabulary and supports any script. It does memorise heavily duplicated texts, so a
corpus with duplicates should be weighted with ``compute_duplicate_weights``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from starloom.llm.arrays import lengths_to_offsets, distinct, extend, list_sums, mix64
from starloom.llm.blocks import Blocks
from starloom.llm.copies import with_weights
from starloom.llm.rows import with_language
from starloom.llm.texts import Rows, iter_text_chunks
from starloom.operators.joins import lookup, union_by_name
from starloom.runtime import pin, pin_and_release, pin_columnar

# An n-gram is packed into an int64: a leading 1, then its bytes in text order. Seven bytes fit.
MAX_ORDER = 7
# Neither sentinel byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
# Discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_ENTRIES_PER_ARRAY = 2**16
_COUNT_CHUNK_BYTES = 16 * 2**20

# `share` is an n-gram's discounted probability. `spent` is the sum of `share` over the n-grams
# that extend it; the remaining probability mass is the backoff weight of the next shorter context.
_ENTRY_DTYPE = np.dtype([("share", "<f4"), ("spent", "<f4")])
_ARRAYS_SCHEMA = "key array<bigint>, share array<float>, spent array<float>"


@dataclass(frozen=True)
class KneserNeyModel:
    """A model whose ``arrays`` rows hold sorted n-gram hashes with their ``share`` and ``spent``."""

    arrays: DataFrame
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, weights: DataFrame | None = None
    ) -> "KneserNeyModel":
        """Fit the model on all n-grams in ``text``, separately per ``lang`` and without pruning.

        A null language is treated as its own language, a null text as empty, and duplicate rows
        are each counted. With ``weights`` from ``compute_duplicate_weights``, counts are weighted
        per row. Discounting needs integer counts, so n-gram totals are rounded, with a minimum of 1.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
        rows = with_language(docs)
        if weights is None:
            rows = rows.withColumn("weight", lit(1.0))
        else:
            rows = with_weights(rows, weights)
        partial_counts = rows.select("language", "text", "weight").mapInArrow(
            partial(_count_ngrams, order=order),
            "language bigint, gram bigint, count double",
        )
        # The epsilon makes halves round up regardless of floating-point summation order.
        total = expr("greatest(floor(sum(count) + 0.5 + 1e-6), 1) AS count")
        ngram_counts = pin_and_release(
            partial_counts.groupBy("language", "gram").agg(total)
        )
        num_ngrams = ngram_counts.count()
        entries = _build_model_entries(
            pin(union_by_name(_adjusted_counts(ngram_counts, order)))
        )
        bucket = pmod(
            xxhash64("language", "gram"),
            math.ceil((num_ngrams + 1) / _ENTRIES_PER_ARRAY),
        )
        by_bucket = entries.withColumn("array", bucket).groupBy("array")
        return cls(
            pin_columnar(by_bucket.applyInArrow(_sorted_arrays, _ARRAYS_SCHEMA)), order
        )

    def save(self, path: str) -> None:
        """Write the model as a new Parquet dataset."""
        self.arrays.withColumn("order", lit(self.order)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        """Read a saved model."""
        stored = spark.read.parquet(path)
        return cls(stored.drop("order"), stored.agg(F.max("order")).first()[0] or 1)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``n_symbols`` and ``log10_probability`` for each row.

        A null text is treated as empty, so only its end symbol is scored. For a language not seen
        in training, all 256 symbols are equally likely.
        """
        order = self.order

        def score_block(block: pa.Table, entries: np.ndarray) -> dict:
            return {
                "doc_id": block["doc_id"],
                "lang": block["lang"],
                "n_symbols": pc.binary_length(block["text"]).to_numpy().astype(np.int64)
                + 1,
                "log10_probability": log10_probabilities(block, entries, order),
            }

        schema = (
            "doc_id bigint, lang string, n_symbols bigint, log10_probability double"
        )
        return self.attach(docs).apply(score_block, schema)

    def attach(self, docs: DataFrame) -> Blocks:
        """Partition documents into blocks and attach the entries ``log10_probabilities`` needs."""
        order = self.order

        def get_lookup_keys(block: pa.Table) -> np.ndarray:
            return _index_block_ngrams(block, order)[0]

        return Blocks.of(with_language(docs)).look_up(
            get_lookup_keys, self.arrays, _ENTRY_DTYPE
        )


def _group_by_language(rows: Rows) -> Iterator[tuple[int, np.ndarray]]:
    """Return each language's hash paired with its row indices."""
    languages = rows["language"].to_numpy()
    sort_indices = np.argsort(languages, kind="stable")
    distinct_languages, starts = np.unique(languages[sort_indices], return_index=True)
    return zip(distinct_languages, np.split(sort_indices, starts[1:]))


def _encode_ngrams(
    rows: Rows, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Dictionary-encode n-grams, returning the dictionary and per-chunk indices and text offsets."""
    padding, text_offsets = _START * (order - 1), []
    chunk_dictionaries, chunk_indices = [], []
    for chunk in iter_text_chunks([rows], 2**20):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        symbols = np.frombuffer(
            b"".join(padding + text.lower() + _END for text in texts), np.uint8
        )
        ngrams = np.ones(len(symbols) - len(padding), np.int64)
        for step in range(order):
            ngrams <<= 8
            ngrams |= symbols[step : step + len(ngrams)]
        lengths = np.array([len(text) + 1 for text in texts])
        text_starts = lengths_to_offsets(lengths + len(padding))[1:-1]
        ngrams = np.delete(ngrams, text_starts[:, None] - np.arange(1, order))
        encoded = pa.array(ngrams).dictionary_encode()
        chunk_dictionaries.append(encoded.dictionary.to_numpy())
        chunk_indices.append(encoded.indices.to_numpy().copy())
        text_offsets.append(lengths_to_offsets(lengths))
    merged = pa.array(np.concatenate(chunk_dictionaries)).dictionary_encode()
    for indices, offset in zip(
        chunk_indices, lengths_to_offsets(list(map(len, chunk_dictionaries)))
    ):
        indices[:] = merged.indices.to_numpy()[offset:][indices]
    return merged.dictionary.to_numpy(), list(zip(chunk_indices, text_offsets))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        for language, row_indices in _group_by_language(rows):
            ngrams, chunks = _encode_ngrams(rows.take(row_indices), order)
            weights = rows["weight"].to_numpy()[row_indices]
            counts = np.zeros(len(ngrams))
            for indices, offsets in chunks:
                chunk_weights, weights = np.split(weights, [len(offsets) - 1])
                counts += np.bincount(
                    indices, np.repeat(chunk_weights, np.diff(offsets)), len(ngrams)
                )
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _adjusted_counts(ngram_counts: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield raw counts for the highest order and continuation counts for each lower order.

    An n-gram's continuation count is the number of distinct symbols that precede it.
    """
    counts = ngram_counts
    for size in range(order, 0, -1):
        yield counts.withColumn("size", lit(size))
        leading_bit = 256 ** (size - 1)
        counts = counts.groupBy(
            "language", (col("gram") % leading_bit + leading_bit).alias("gram")
        ).count()


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate three discounts per language and n-gram size from the counts of counts."""
    counts_of_counts = [expr(f"count_if(count = {k}) AS n{k}") for k in (1, 2, 3, 4)]
    discounts = []
    for k, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        ratio = expr(f"try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})")
        estimate = k - (k + 1) * ratio
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    by_size = counts.groupBy("language", "size").agg(*counts_of_counts)
    return by_size.select("language", "size", array(*discounts).alias("discounts"))


def _build_model_entries(counts: DataFrame) -> DataFrame:
    """Compute ``share`` and ``spent`` per n-gram. Each context's window has at most 256 rows."""
    with_discounts = lookup(
        counts, pin(_estimate_discounts(counts)), ["language", "size"], "gram"
    )
    context_total = F.sum("count").over(Window.partitionBy("language", "context"))
    probabilities = with_discounts.withColumn(
        "context", shiftright("gram", 8)
    ).withColumn(
        "share", expr("count - discounts[int(least(count, 3)) - 1]") / context_total
    )
    stack_expr = "stack(2, gram, share, 0D, context, 0D, share) AS (gram, share, spent)"
    sums = [F.sum(name).cast("float").alias(name) for name in _ENTRY_DTYPE.names]
    return (
        probabilities.selectExpr("language", stack_expr)
        .groupBy("language", "gram")
        .agg(*sums)
    )


def _ngram_keys(languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return extend(mix64(ngrams), languages)


def _sorted_arrays(entries: pa.Table) -> pa.Table:
    keys = _ngram_keys(entries["language"].to_numpy(), entries["gram"].to_numpy())
    sort_indices = np.argsort(keys)
    columns = [
        keys.view(np.int64),
        *(entries[name].to_numpy() for name in _ENTRY_DTYPE.names),
    ]
    offsets = pa.array([0, len(keys)], pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, column[sort_indices]) for column in columns
    ]
    return pa.table(lists, ["key", *_ENTRY_DTYPE.names])


def _index_block_ngrams(block: pa.Table, order: int) -> tuple[np.ndarray, list[tuple]]:
    """Return a block's sorted lookup keys and a per-language index into them.

    Each language's entry holds its row indices, its ``_encode_ngrams`` chunks, and the key indices
    of its distinct n-grams' suffixes and contexts, with shape (size, suffix or context, n-gram).
    """
    keys, groups = [], []
    leading_bits = 256 ** np.arange(1, order + 1)[:, None]
    for language, row_indices in _group_by_language(block):
        ngrams, chunks = _encode_ngrams(block.take(row_indices), order)
        suffixes = ngrams & (leading_bits - 1) | leading_bits
        keys.append(
            _ngram_keys(language, np.stack([suffixes, suffixes >> 8], axis=1)).reshape(
                -1
            )
        )
        groups.append((row_indices, chunks))
    lookup_keys, key_indices = distinct(np.concatenate(keys))
    key_indices = np.split(key_indices, lengths_to_offsets(list(map(len, keys)))[1:-1])
    return lookup_keys, [
        (*group, indices.reshape(order, 2, -1))
        for group, indices in zip(groups, key_indices)
    ]


def log10_probabilities(block: pa.Table, entries: np.ndarray, order: int) -> np.ndarray:
    """Compute the log10 probability of each text in a block from ``KneserNeyModel.attach``."""
    scores = np.zeros(len(block))
    for row_indices, chunks, key_indices in _index_block_ngrams(block, order)[1]:
        probability = np.full(key_indices.shape[2], 1 / 256)
        for suffix, context in key_indices:
            backoff_weight = np.maximum(
                1 - entries["spent"][context], np.finfo(np.float32).epsneg
            )
            probability = entries["share"][suffix] + backoff_weight * probability
        log_probs = np.log10(probability)
        scores[row_indices] = np.concatenate(
            [list_sums(log_probs[indices], offsets) for indices, offsets in chunks]
        )
    return scores
