"""Readers for the Parquet input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagcast import schemas
from tagcast.session import table_path

_TABLE_SCHEMAS = {
    "search_posts": schemas.SEARCH_POSTS,
    "search_pages": schemas.SEARCH_PAGES,
    "live_posts": schemas.LIVE_POSTS,
    "pair_lines": schemas.PAIR_LINES,
    "text_queries": schemas.TEXT_QUERIES,
    "tracked_terms": schemas.TRACKED_TERMS,
}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing an earlier run's table, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``; known tables use their declared schema."""
    reader = spark.read
    schema = _TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
