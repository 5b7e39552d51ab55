"""Helpers for logging load progress metrics to the ``starloom`` logger."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("starloom")


def _format_metrics(metrics: dict) -> str:
    return ", ".join(f"{name}={value}" for name, value in metrics.items())


def report(subject: str, **metrics) -> None:
    """Log the metrics of a completed step."""
    logger.info("%s: %s", subject, _format_metrics(metrics))


def warn_nonzero(subject: str, counts: dict[str, int]) -> None:
    """Log a warning with the nonzero counts, or an info message if there are none."""
    nonzero_counts = {name: count for name, count in counts.items() if count}
    if nonzero_counts:
        logger.warning("%s: %s", subject, _format_metrics(nonzero_counts))
    else:
        logger.info("%s: none", subject)


def report_rows(subject: str, df: DataFrame) -> int:
    """Log each row of a sorted summary, fetching one partition at a time; return the row count."""
    row_count = 0
    for row_count, row in enumerate(df.toLocalIterator(), 1):
        report(f"{subject} {row_count}", **row.asDict())
    return row_count
