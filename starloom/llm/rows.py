"""Select operator input columns from a document table and join operator decisions back to it.

Rows are keyed by ``doc_id`` and a hash of the text, so ids may be null or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from starloom.operators.dedup import first_row_per_key


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Return the ``text_hash`` column, treating null text as empty."""
    return xxhash64(_text()).alias("text_hash")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null as empty) and ``extra_cols``, avoiding name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), _text().alias("text"), *extra_cols
    )


def with_language(docs: DataFrame) -> DataFrame:
    """Extend ``select_id_and_text`` with ``text_hash``, ``lang`` and its non-null hash ``language``."""
    lang = col("lang").cast("string")
    return select_id_and_text(
        docs, text_hash(), lang.alias("lang"), xxhash64(lang).alias("language")
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    also_by: Sequence[str] = (),
    once: bool = False,
) -> DataFrame:
    """Join decisions to documents on ``doc_id``, ``text_hash`` and the ``also_by`` columns.

    The original document columns are nested in the ``row`` struct, alongside the non-key decision
    columns. If ``once`` is true, documents are first deduplicated on the join key.
    """
    # Cast both join keys to the same type. If they differed even in nullability, Spark would add
    # its own cast and shuffle the texts a second time.
    key_fields = ", ".join(
        ["doc_id bigint", "text_hash bigint", *(f"{name} string" for name in also_by)]
    )

    def build_join_key(hash_col: Column) -> Column:
        return struct("doc_id", hash_col, *also_by).cast(f"struct<{key_fields}>")

    keyed_docs = docs.select(
        build_join_key(text_hash()).alias("identity"), struct("*").alias("row")
    )
    if once:
        keyed_docs = first_row_per_key(
            keyed_docs, ["identity"], [col("row").dropFields("text").cast("string")]
        )
    keyed_decisions = decisions.withColumn("identity", build_join_key(col("text_hash")))
    return keyed_docs.join(
        keyed_decisions.drop("doc_id", "text_hash", *also_by).hint("merge"),
        "identity",
        how,
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have a match in ``decisions``."""
    return join_decisions(docs, decisions, "left_semi").select("row.*")


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and recomputing ``n_chars`` if present."""
    field_types = {
        field.name: field.dataType for field in joined.schema["row"].dataType
    }
    rows = joined.select("row", text.alias("new_text"))
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in field_types:
        row = row.withField("n_chars", length("new_text").cast(field_types["n_chars"]))
    return rows.select(row.alias("row")).select("row.*")
