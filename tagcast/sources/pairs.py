"""Headerless pair files: ``row_id,item`` lines, one folder per modality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pair-file names and the modality each one holds.
FILE_MODALITIES = {
    "location.csv": "location",
    "word.csv": "word",
    "hashtag.csv": "hashtag",
    "mention.csv": "mention",
}


def parse_pair_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split lines on commas; keep those with exactly two fields.

    Trailing commas do not count as fields (as a Java ``split`` would drop
    trailing empty strings): ``1,a,`` is kept, ``1,`` and ``1,a,b`` are not.
    Fields are not trimmed; a carriage return stays in the item.
    """
    fields = F.split(F.regexp_replace(F.col(line_col), r",+\z", ""), ",", -1)
    keep = [c for c in lines.columns if c != line_col]
    return (
        lines.withColumn("_f", fields)
        .filter(F.size("_f") == 2)
        .select(*keep, F.col("_f")[0].alias("row_id"), F.col("_f")[1].alias("item"))
    )


def modality_of_file(file_name) -> F.Column:
    """Modality of a pair-file name, null for unknown files."""
    mapping = F.create_map(*[x for kv in FILE_MODALITIES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return mapping[file_name]


def pairs_from_lines(pair_lines: DataFrame) -> DataFrame:
    """Interactions of pair-file lines given as (file_name, line)."""
    parsed = parse_pair_lines(pair_lines)
    return (
        parsed.withColumn("modality", modality_of_file(F.col("file_name")))
        .filter(F.col("modality").isNotNull())
        .select("modality", "row_id", "item")
    )


def write_pairs(interactions: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write unquoted ``row_id,item`` lines, one folder per modality.

    ``overwrite`` replaces the files of an earlier run, ``append`` adds to
    them.  Folders are ``modality=<name>``, so readers prune by modality.
    """
    (
        interactions.select("modality", F.concat_ws(",", "row_id", "item").alias("value"))
        .write.mode(mode)
        .partitionBy("modality")
        .text(path)
    )


def read_pair_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw pair files as (file_name, line), one row per ``\\n``-ended line.

    Only ``\\n`` ends a line, so a carriage return written inside an item
    is read back as part of it.
    """
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value").alias("line")
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read pair folders written by ``write_pairs`` as text, with no header."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_pair_lines(lines, "value").select("modality", "row_id", "item")
