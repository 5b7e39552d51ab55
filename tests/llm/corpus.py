"""Synthetic test documents: generated text and rows with edge cases in every column."""

import random
import re

from pyspark.sql.functions import lit

from starloom.runtime import create_metrics_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "count",
        "size",
        "start",
        "length",
        "offset",
        "kept",
        "score",
        "ids",
        "language",
    ),
    *(
        "row",
        "identity",
        "text_hash",
        "findings",
        "digest",
        "root",
        "content",
        "_rank",
        "a.b",
    ),
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "fr": "é le ou ç è ai eux".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate deterministic text with ``num_words`` synthetic words."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def edge_case_rows(long_text_words=60_000):
    """Return rows with nulls, blanks, duplicates, unusual characters and a very long text."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n\v\f ", "en", "web"),
        (9004, "a", "xx", "é"),
        (None, generate_text(9005, 70), "en", "web"),
        (None, generate_text(9006, 70), None, "books"),
        (None, None, None, None),
        (9007, generate_text(9007, 60), "en", "books"),
        (9007, generate_text(9007, 60), "en", "books"),
        (9007, generate_text(9008, 60), "fr", None),
        (-9009, "É x y \U0001f600 \x00 İ ß\r\nZ\n\nZ\nZ", "", ""),
        (2**62, "xy" * 3000, "en", "web"),
        (9010, generate_text(9010, long_text_words), "en", "web"),
    ]


def numbered_rows(texts, lang="en", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns to test for name collisions."""
    docs = create_metrics_df(spark, rows, SCHEMA).repartition(3)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
