"""Jobs over pair files written by an earlier collection run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.operators import cco, interactions as ix
from tagcast.plans.archive import ARCHIVE_SETTINGS, archive_interactions, fit, recommend_from_own_model
from tagcast.session import run_folder
from tagcast.sources.pairs import pairs_from_lines, parse_pair_lines as _parse, read_pairs, write_pairs
from tagcast.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_lines")


def parse_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with exactly two comma-separated fields, as (file_name, row_id, item)."""
    return _parse(_lines(spark, folder))


def read_pair_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pair-file lines as one interactions table labelled by modality."""
    return pairs_from_lines(_lines(spark, folder))


def write_pair_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the archive's pairs as pair files and read them back."""
    out = out or run_folder(spark, "write_pair_files")
    write_pairs(archive_interactions(spark, folder), f"{out}/pairs", mode="overwrite")
    return read_pairs(spark, f"{out}/pairs")


def _distinct_trainable(spark: SparkSession, folder: str) -> DataFrame:
    matrix = ix.interaction_matrix(read_pair_files(spark, folder))
    return ix.drop_sentinel(matrix.filter(F.col("modality").isin(*ix.TRAINED_MODALITIES)))


def downsample_cap_20(spark: SparkSession, folder: str) -> DataFrame:
    """Pair-file interactions thinned with a cap of 20."""
    return cco.downsample(_distinct_trainable(spark, folder), max_interactions=20)


def train_from_pair_files(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators trained on pair files, saved and read back."""
    return fit(read_pair_files(spark, folder), ARCHIVE_SETTINGS).indicators


def train_from_text(spark: SparkSession, pairs: str, model_path: str) -> DataFrame:
    """Train on headerless text files (one ``modality=`` folder each) and save the model at ``model_path``."""
    return fit(read_pairs(spark, pairs), ARCHIVE_SETTINGS, out=model_path).indicators


def recommend_pair_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Four hashtags per pair-file row from the model of those files."""
    return recommend_from_own_model(read_pair_files(spark, folder), ARCHIVE_SETTINGS)
