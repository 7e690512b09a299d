"""The model as tables: indicators, vocabulary and one metadata row.

The model stays distributed: indicators and vocabulary are Parquet tables
partitioned by modality, so loading one modality prunes the others.  A saved
model is a series of versions, of which the last complete one is current.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast import schemas
from tagcast.operators.cco import TrainSettings
from tagcast.operators.ordering import with_positions
from tagcast.session import create_marker, list_names


@dataclass
class Model:
    """Indicators, vocabulary and what they were trained with."""

    indicators: DataFrame
    vocabulary: DataFrame
    settings: TrainSettings
    n_rows: int


def build_vocabulary(items: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense 0-based index per distinct (modality, item), in item order.

    Items compare as UTF-8 bytes (Spark's binary string order).  The index
    is a global position over (modality, item) minus the position of the
    modality's first item; positions come from range partitions, never from
    one window over a whole modality.
    """
    distinct = items.select("modality", "item").distinct()
    positioned = with_positions(distinct, [F.col("modality"), F.col("item")], partitions=partitions)
    starts = positioned.groupBy("modality").agg(F.min("position").alias("_start"))
    return positioned.join(F.broadcast(starts), "modality").select(
        "modality", "item", (F.col("position") - F.col("_start")).alias("item_index")
    )


def index_indicators(indicators: DataFrame, vocabulary: DataFrame, primary: str = "hashtag") -> DataFrame:
    """Replace target and feature strings by their vocabulary indices."""
    targets = vocabulary.filter(F.col("modality") == primary).select(
        F.col("item").alias("target"), F.col("item_index").alias("target_index")
    )
    features = vocabulary.select("modality", F.col("item").alias("feature"), F.col("item_index").alias("feature_index"))
    return (
        indicators.join(targets, "target")
        .join(features, ["modality", "feature"])
        .select("modality", "target_index", "feature_index", "llr_micro")
    )


def decode_indicators(indexed: DataFrame, vocabulary: DataFrame, primary: str = "hashtag") -> DataFrame:
    """Map indices of exported indicators back to item strings."""
    targets = vocabulary.filter(F.col("modality") == primary).select(
        F.col("item_index").alias("target_index"), F.col("item").alias("target")
    )
    features = vocabulary.select(
        "modality", F.col("item_index").alias("feature_index"), F.col("item").alias("feature")
    )
    return (
        indexed.join(targets, "target_index")
        .join(features, ["modality", "feature_index"])
        .select("modality", "target", "feature", "llr_micro")
    )


def indicator_rows(indicators: DataFrame) -> DataFrame:
    """One sparse row per (modality, target): a map from feature to weight.

    A row holds at most the pruning limit of entries, so collecting it is
    bounded.
    """
    return (
        indicators.groupBy("modality", "target")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "llr_micro")))).alias("features"))
        .select("modality", "target", "features", F.size("features").alias("n_features"))
    )


def explode_rows(rows: DataFrame) -> DataFrame:
    """Inverse of ``indicator_rows``: back to (modality, target, feature, llr_micro)."""
    return rows.select("modality", "target", F.explode("features").alias("feature", "llr_micro"))


def metadata_frame(spark: SparkSession, settings: TrainSettings, n_rows: int) -> DataFrame:
    """One metadata row describing a trained model."""
    row = (
        settings.primary,
        list(settings.modalities),
        int(n_rows),
        int(settings.max_interactions),
        int(settings.max_indicators),
        int(settings.seed),
        settings.text_profile,
    )
    return spark.createDataFrame([row], schemas.MODEL_METADATA)


def save_model(model: Model, path: str, version: str = "model") -> None:
    """Write the model as a new version under ``path`` and make it the current one.

    Every save has its own folder.  An empty marker file that names the folder is
    created last, so a save that stops midway leaves the version before it in
    use, whole.  Earlier versions stay and can be loaded by their name.
    """
    spark = model.indicators.sparkSession
    number = len(list_names(spark, f"{path.rstrip('/')}/published"))
    name = f"{number:08d}.{version}.{uuid.uuid4().hex[:12]}"
    base = f"{path.rstrip('/')}/versions/{name}"
    model.indicators.select(*schemas.INDICATORS.fieldNames()).write.partitionBy("modality").parquet(f"{base}/indicators")
    model.vocabulary.select(*schemas.VOCABULARY.fieldNames()).write.partitionBy("modality").parquet(f"{base}/vocabulary")
    metadata_frame(spark, model.settings, model.n_rows).coalesce(1).write.parquet(f"{base}/metadata")
    create_marker(spark, f"{path.rstrip('/')}/published/{name}")


def _published(spark: SparkSession, path: str, version: str | None) -> list[str]:
    names = list_names(spark, f"{path.rstrip('/')}/published")
    return [n for n in names if version is None or n.split(".", 1)[1].rsplit(".", 1)[0] == version]


def has_model(spark: SparkSession, path: str, version: str | None = None) -> bool:
    """Whether a complete model (of this version, if given) is saved at ``path``."""
    return bool(_published(spark, path, version))


def load_model(spark: SparkSession, path: str, version: str | None = None) -> Model:
    """Read the current model, or the latest save of ``version``, with declared schemas; only listed modalities load."""
    names = _published(spark, path, version)
    if not names:
        raise FileNotFoundError(f"no saved model {version or ''} at {path}")
    base = f"{path.rstrip('/')}/versions/{names[-1]}"
    meta = spark.read.schema(schemas.MODEL_METADATA).parquet(f"{base}/metadata").first()
    settings = TrainSettings(
        primary=meta["primary_modality"],
        modalities=tuple(meta["modalities"]),
        max_interactions=meta["max_interactions"],
        max_indicators=meta["max_indicators"],
        seed=meta["seed"],
        text_profile=meta["text_profile"],
    )
    modalities = list(settings.modalities)
    indicators = (
        spark.read.schema(schemas.INDICATORS)
        .parquet(f"{base}/indicators")
        .filter(F.col("modality").isin(*modalities))
        .select(*schemas.INDICATORS.fieldNames())
    )
    vocabulary = (
        spark.read.schema(schemas.VOCABULARY)
        .parquet(f"{base}/vocabulary")
        .filter(F.col("modality").isin(*modalities))
        .select(*schemas.VOCABULARY.fieldNames())
    )
    return Model(indicators, vocabulary, settings, meta["n_rows"])
