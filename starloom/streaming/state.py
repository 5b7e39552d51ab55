"""Table-backed streaming state: ID-clustered tables, changelog journals and additive aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from starloom.operators.dedup import keep_first, keep_last
from starloom.operators.joins import filter_by_batch_keys
from starloom.runtime import pin
from starloom.sources.warehouse import Table, Warehouse

IDS_PER_RANGE = 2**20


def clustered_by_id(layer: str, name: str, key: str, **table_options) -> Table:
    """Define a table clustered by ID, so that a batch reads only the ID ranges it touches."""
    return Table(
        layer,
        name,
        cluster=(key,),
        gather_by=f"{key} div {IDS_PER_RANGE}",
        **table_options,
    )


def append_once(target: Warehouse, table: Table, df: DataFrame, tag: str) -> None:
    """Append a batch idempotently, skipping the write if the table already has its tag."""
    if not target.is_tagged(table, tag):
        target.append(table, df, tag=tag)


def _build_changelog(
    target: Warehouse, journal: Table, batch: DataFrame, last_wins: bool
) -> DataFrame:
    """Return each item's new current row with sign 1, and any row it supersedes with sign -1."""
    deduplicate = keep_last if last_wins else keep_first
    incoming_df = deduplicate(batch, "order_item_id", "source_row")
    if not target.exists(journal):
        return incoming_df.withColumn("sign", lit(1))

    incoming_df = pin(incoming_df)
    inserts_df = target.read(journal).filter("sign = 1").drop("sign")
    current_df = deduplicate(
        filter_by_batch_keys(inserts_df, incoming_df, "order_item_id"),
        "order_item_id",
        "source_row",
    )
    lookup_df = current_df.selectExpr("order_item_id AS held_id", "struct(*) AS held")
    joined_df = incoming_df.join(lookup_df, expr("order_item_id <=> held_id"), "left")
    upserts_df = joined_df.filter(
        f"held IS NULL OR source_row {'>' if last_wins else '<'} held.source_row"
    )
    stack_expr = f"stack(2, struct({', '.join(incoming_df.columns)}), 1, held, -1) AS (line, sign)"
    return (
        upserts_df.selectExpr(stack_expr)
        .filter("line IS NOT NULL")
        .select("line.*", "sign")
    )


def journal_batch(
    target: Warehouse, journal: Table, batch: DataFrame, tag: str, last_wins: bool
) -> DataFrame:
    """Append a batch's changes to each item's current row to the journal, and return them.

    Inserts have ``sign`` 1 and retractions have -1, so totals can be maintained by summing signed
    values. The row with the lowest ``source_row`` (highest if ``last_wins``) is current, regardless
    of batch arrival order. The journal is append-only.
    """
    if not target.is_tagged(journal, tag):
        target.append(
            journal, _build_changelog(target, journal, batch, last_wins), tag=tag
        )
    return (
        target.read_marking_last_load(journal, "is_new").filter("is_new").drop("is_new")
    )


def signed_sum(value_expr: str, prefix: str) -> list[Column]:
    """Return aggregates for a signed sum and non-null count, as ``<prefix>_sum`` and ``_count``."""
    return [
        expr(f"coalesce(sum(bigint(sign) * {value_expr}), 0) AS {prefix}_sum"),
        expr(f"sum(if({value_expr} IS NULL, 0, sign)) AS {prefix}_count"),
    ]


def add_to_totals(
    target: Warehouse,
    table: Table,
    deltas: DataFrame,
    group_keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame],
    tag: str,
) -> None:
    """Merge a batch's deltas into the stored totals idempotently.

    Every non-key column of ``deltas`` is summed. ``finalize`` drops groups that have become empty
    and computes derived metrics, which are stored alongside the sums.
    """
    publication = target.publication(table)
    if publication is not None:
        if publication.tag == tag:
            return
        deltas = deltas.unionByName(target.read(table).select(*deltas.columns))
    sum_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in deltas.columns
        if name not in group_keys
    ]
    target.replace(
        table, finalize(deltas.groupBy(*group_keys).agg(*sum_exprs)), tag=tag
    )
