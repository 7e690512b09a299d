"""Skew-aware joins.

One key may hold a third of all rows: the sentinel, a topic word, a hugely
active poster.  A plain sort-merge join sends every row of that key to one
task.  ``salted_join`` spreads the rows of the hottest keys over several
salts on the large side and replicates only those keys' rows on the other
side.  The table of hot keys has at most one row for each ``hot_rows`` rows of
data.  It is written once, so Spark knows its size and broadcasts it only if
it is small.  Keys that are not salted still join exactly (salt 0), so results never change - only the
work per task does.  Adaptive query execution stays on as a second line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.session import run_folder
from tagcast.sources.tables import stored

# A key is hot once it has this many rows on the large side.
HOT_ROWS = 1_000_000
# Target rows per salt of a hot key.
ROWS_PER_SALT = 1_000_000


# Rows that a task should aggregate at a time.
ROWS_PER_TASK = 2_000_000


def tasks_for(spark: SparkSession, rows: int | None) -> int:
    """How many tasks share ``rows`` rows that a join is about to make, whatever the size of its input."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(rows or 0) // ROWS_PER_TASK))


def hot_keys(
    key_counts: DataFrame,
    on: list[str],
    count_col: str,
    hot_rows: int = HOT_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """The keys with at least ``hot_rows`` rows and the number of salts each gets."""
    salts = F.ceil(F.col(count_col) / F.lit(rows_per_salt)).cast("int")
    return key_counts.filter(F.col(count_col) >= hot_rows).select(*on, F.greatest(F.lit(2), salts).alias("_salts"))


def salted_join(
    big: DataFrame,
    other: DataFrame,
    on: list[str],
    key_counts: DataFrame,
    count_col: str,
    spread: list[str],
    how: str = "inner",
    hashed: bool = False,
    **hot_options,
) -> DataFrame:
    """Join ``big`` to ``other`` on ``on`` with the hot keys of ``big`` salted.

    ``key_counts`` holds the keys with the number of ``big`` rows each has
    (often it is ``other`` itself, a per-key statistic of ``big``).
    ``spread`` names columns of ``big`` that vary within a key; their hash
    picks the salt.  ``how`` may be ``inner`` or ``left``.  ``hashed`` holds
    ``other``, which then has one short row per key, as hash tables, so that
    ``big`` is not sorted.
    """
    hot = stored(hot_keys(key_counts, on, count_col, **hot_options), run_folder(big.sparkSession, "hot_keys"))
    big_salted = (
        big.join(hot, on, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_salts")).cast("int")
            ),
        )
        .drop("_salts")
    )
    other_salted = (
        other.join(hot, on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    if hashed:
        other_salted = other_salted.hint("shuffle_hash")
    elif how == "inner":  # equal rows of ``other`` then follow each other, which compresses well
        return other_salted.join(big_salted, on + ["_salt"]).drop("_salt")
    return big_salted.join(other_salted, on + ["_salt"], how).drop("_salt")
