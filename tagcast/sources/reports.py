"""Text reports: one block per post, replacing an earlier run's output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_reports(reports: DataFrame, path: str, column: str = "report") -> None:
    """Write each report block as text under ``path``, replacing what is there."""
    reports.select(column).write.mode("overwrite").text(path)
