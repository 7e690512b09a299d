"""Repeatable hashing for down-sampling.

The hash depends only on the pair, never on partitioning or input order, so
a sample is the same on one core or on a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(seed: int, modality: Column, row_id: Column, item: Column) -> Column:
    """First eight hex digits of md5('seed|modality|row_id|item') as an unsigned integer."""
    key = F.concat_ws("|", F.lit(str(seed)), modality, row_id, item)
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
