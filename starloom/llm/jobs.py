"""The operators with production settings, over ``documents.parquet`` and ``pages.parquet``."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from starloom.llm.credentials import CREDENTIAL_RULES, find_secrets
from starloom.llm.fingerprints import fingerprint_documents
from starloom.llm.licenses import scan_licenses
from starloom.llm.mixing import Mix, mix_sources
from starloom.llm.near_duplicates import near_duplicate_classes
from starloom.llm.packing import pack_documents
from starloom.llm.quality import evaluate_quality
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.suffix_tree import SuffixTree
from starloom.llm.warc import read_records, write_archives
from starloom.runtime import create_scratch_folder
from starloom.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def build_default_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus in at most two epochs, assigning source weights round-robin."""

    def assign_weights(sources: list) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, assign_weights, total_share=1.5, max_epochs=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality filter."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("text_hash")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint."""
    return fingerprint_documents(read_documents(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents.

    Returns per-document removal statistics and a digest of the remaining text.
    """
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicate_classes(read_documents(spark, data_dir)).drop("text_hash")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the matching spans."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("matches").cast("long").alias("n_matches"),
        array_max("matches.coverage").alias("best_coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all finding spans."""
    strong_kinds = [rule.name for rule in CREDENTIAL_RULES if rule.strong]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(_format_spans(filter_findings(*strong_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("findings"), "kind").alias("spans"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2048-token sequences."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the default mix takes from each document."""
    return build_default_mix(read_documents(spark, data_dir)).tally()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on an 80% split."""
    is_training = expr("NOT (crc32(string(doc_id)) % 5 <=> 1)")
    return (
        SuffixTree.learn(read_documents(spark, data_dir), is_training)
        .scores()
        .selectExpr(
            "doc_id",
            "NOT trained_on AS held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "root_score AS base_score",
            "score",
            "mean_depth",
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, in a scratch folder by default, and read the records back."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    records = read_records(
        write_archives(pages, output_dir or create_scratch_folder(spark, "warc"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")
