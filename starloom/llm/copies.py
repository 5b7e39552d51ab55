"""Weight rows so that each group of exact or near duplicates counts as one document per language.

Each text gets several MinHash keys, one per hash function over its word shingles. Its group size is
estimated as the median number of rows that share one of its keys. Edits and boilerplate lines change
only a few keys, so an edit does not remove a text from its group, nor does boilerplate add it to one.

A row's weight is the inverse of its group size. Weights of exact duplicates sum to one. Those of
near duplicates sum to slightly more, since each key is missing from a few of them. Texts that
consist mostly of one shared passage also form a group.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, first

from starloom.llm.arrays import lengths_to_offsets, extend
from starloom.llm.near_duplicates import OrderMinHash
from starloom.llm.rows import with_language
from starloom.llm.texts import Rows, map_texts
from starloom.operators.joins import lookup, sparse_lookup
from starloom.runtime import pin_and_release

_KEYS_PER_TEXT = 25
_TEXT_KEY = ("language", "text_hash")
# Prime slot count. Hashes spread across all words of a bitmap, so the bitmap is capped at 2 MB.
_GROUPED_SLOTS = 2**24 - 3


def compute_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Return ``language``, ``text_hash`` and per-row ``weight`` for texts in a duplicate group."""
    schema = "language bigint, text_hash bigint, keys array<bigint>"
    texts = map_texts(with_language(docs), _min_shingle_hashes, schema).groupBy(
        *_TEXT_KEY
    )
    texts = pin_and_release(
        texts.agg(count("*").alias("copies"), first("keys").alias("keys"))
    )
    keys = texts.select(*_TEXT_KEY, "copies", explode("keys").alias("key"))
    shared_keys = (
        keys.groupBy("key").agg(F.sum("copies").alias("holders")).filter("holders > 1")
    )
    matched_keys = lookup(
        keys, pin_and_release(shared_keys), ["key"], "text_hash", "inner"
    )
    median = expr(
        f"get(sort_array(collect_list(holders), false), {_KEYS_PER_TEXT // 2})"
    )
    return pin_and_release(
        matched_keys.groupBy(*_TEXT_KEY).agg((1 / median).alias("weight")).dropna()
    )


def with_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the ``weight`` from ``compute_duplicate_weights``, defaulting to 1 for unique texts.

    Only texts that may belong to a duplicate group are shuffled for the join.
    """
    return sparse_lookup(rows, weights, _TEXT_KEY, "doc_id", _GROUPED_SLOTS).fillna(
        {"weight": 1.0}
    )


def _min_shingle_hashes(rows: Rows) -> dict:
    keys = OrderMinHash(bands=_KEYS_PER_TEXT, samples=1).band_keys(rows)
    keys = extend(keys, rows["language"].to_numpy()[:, None]).reshape(-1).view("int64")
    offsets = lengths_to_offsets([_KEYS_PER_TEXT] * len(rows)).astype("int32")
    return {name: rows[name] for name in _TEXT_KEY} | {
        "keys": pa.ListArray.from_arrays(offsets, keys)
    }
