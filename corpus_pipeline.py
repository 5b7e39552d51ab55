"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet and
read back, so losing an executor recomputes at most part of one stage.

In every stage, null text is treated as empty, texts of any length are processed in full, ids may be
null or duplicated, and empty input produces empty output. All stages except the last preserve every
input column, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.credentials import redact_secrets
from starloom.llm.jobs import read_documents, build_default_mix
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.quality import drop_low_quality
from starloom.runtime import pin_columnar


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity range.

    Empty texts are dropped, null languages form their own group, and duplicate rows are either all
    kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The lowest id is kept, with nulls last and ties broken by a hash of the text. Identical rows are
    reduced to one, as are all empty texts.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated identifiers and endpoints with a placeholder.

    No rows are dropped, and texts without matches are unchanged.
    """
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents until every source meets its target word count.

    Copies keep their id. Texts without words are dropped, and null sources form their own group.
    """
    return build_default_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence.

    An empty text yields only the end token, long texts are split into chunks, and duplicates are
    packed independently.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; returns the placed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = pin_columnar(stage(spark, docs, sf_dir))
    return docs
