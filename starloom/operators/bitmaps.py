"""Bitmap filters on bigint keys that avoid unnecessary shuffles of wide rows.

A key's slot is its value modulo a prime, and null has a dedicated slot. A bitmap therefore has a
bounded size and can be broadcast regardless of key cardinality. Keys may collide, so ambiguous rows
fall back to a regular join. If broadcasting is disabled, all rows use the regular join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
)

from starloom.runtime import broadcast_limit, pin_with_metrics

# At most 16 MB of bits. Keys that differ by less than this never collide.
BITMAP_SLOTS = 2**27 - 39


def bit_position(index_expr: str) -> tuple[Column, Column]:
    """Return the 64-bit word index and bit mask for a bit index given as a SQL expression."""
    return expr(f"shiftright({index_expr}, 6)"), expr(
        f"shiftleft(1L, int({index_expr} & 63))"
    )


def _key_bit_position(key: str, num_slots: int) -> tuple[Column, Column]:
    return bit_position(f"coalesce(pmod({key}, {num_slots}L), {num_slots}L)")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_slots: int = BITMAP_SLOTS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and the rest; matching is null-safe."""
    if broadcast_limit(df.sparkSession) <= 0:
        return df, df.filter("false")
    word, mask = _key_bit_position(key, num_slots)
    bitmap = broadcast(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def _bitmap_contains(key: str) -> Column:
    word, mask = _key_bit_position(key, BITMAP_SLOTS)
    return (word == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)


@dataclass(frozen=True)
class KeyBitmap:
    """A materialised bitmap of a table's keys, reusable after a single scan of that table.

    Each row of ``words`` also holds its minimum and maximum key in ``least`` and ``greatest``.
    """

    key: str
    words: DataFrame
    count: int
    least: int | None
    greatest: int | None
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyBitmap":
        """Scan ``df`` and materialise a bitmap of its keys."""
        word, mask = _key_bit_position(key, BITMAP_SLOTS)
        words, metrics = pin_with_metrics(
            df.groupBy(word.alias("_word")).agg(
                bit_or(mask).alias("_bits"),
                F.count("*").alias("count"),
                F.min(key).alias("least"),
                F.max(key).alias("greatest"),
            ),
            count=coalesce(F.sum("count"), lit(0)),
            least=F.min("least"),
            greatest=F.max("greatest"),
            has_null=count_if(_bitmap_contains("bigint(NULL)")) > 0,
        )
        return cls(key, words, **metrics)

    @property
    def is_exact(self) -> bool:
        """Whether the key range is narrow enough that each word maps to one contiguous subrange."""
        return self.least is None or self.greatest - self.least < BITMAP_SLOTS - 64

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the source table; matching is null-safe."""
        bitmap = broadcast(self.words.select("_word", "_bits"))
        return df.join(bitmap, _bitmap_contains(self.key), "left_semi")


def with_label(
    df: DataFrame,
    labels_df: DataFrame,
    key: str,
    label_col: str,
    values: Sequence[str | None],
) -> DataFrame:
    """Add the low-cardinality ``label_col`` from a table with one row for every key in ``df``.

    One bitmap is built for each label in ``values``; a key found in exactly one bitmap must have
    that label. Matching is null-safe. Both inputs are read once, and a second time only if keys
    with different labels collide.
    """

    def join_labels(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(col(key).alias("_key"), label_col)
        return left.join(right.hint("merge"), expr(f"{key} <=> _key")).drop("_key")

    if broadcast_limit(df.sparkSession) <= 0:
        return join_labels(df, labels_df)
    word, mask = _key_bit_position(key, BITMAP_SLOTS)
    bitmap_cols = {f"_bits{index}": lit(value) for index, value in enumerate(values)}
    bitmaps = labels_df.groupBy(word.alias("_word")).agg(
        *(
            bit_or(when(col(label_col).eqNullSafe(value), mask).otherwise(0)).alias(
                name
            )
            for name, value in bitmap_cols.items()
        )
    )
    collision_expr = " OR ".join(
        ["false", *(f"({a} & {b}) != 0" for a, b in combinations(bitmap_cols, 2))]
    )
    bitmaps, metrics = pin_with_metrics(
        bitmaps, shared_words=expr(f"count_if({collision_expr})")
    )
    is_set = [col(name).bitwiseAND(mask) != 0 for name in bitmap_cols]
    is_resolved = sum(flag.cast("int") for flag in is_set) == 1
    probed = [
        side.join(broadcast(bitmaps), word == col("_word")) for side in (df, labels_df)
    ]
    label_value = coalesce(*map(when, is_set, bitmap_cols.values()))
    resolved = (
        probed[0]
        .filter(is_resolved)
        .withColumn(label_col, label_value)
        .drop("_word", *bitmap_cols)
    )
    if not metrics["shared_words"]:
        return resolved
    ambiguous = (
        side.filter(~is_resolved).drop("_word", *bitmap_cols) for side in probed
    )
    return resolved.unionByName(join_labels(*ambiguous))
