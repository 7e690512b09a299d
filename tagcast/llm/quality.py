"""Quality rules: plain limits, then robust outliers by language and source.

Each text becomes a few smoothed rates.  For every language and source the
centre and covariance of the most concentrated three quarters of its texts are
estimated (minimum covariance determinant), from a robust and a classical
start.  A text whose Mahalanobis distance from there is too large goes.

Everything is built-in Spark functions.  A concentration step sums moments by
bands of distance, so a group of any size is only ever seen as sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcast.session import checkpoint_root, table_path

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Share of a group's texts on which its estimates rest.
SUPPORT = 0.75
STEPS = 4
#: Texts that a source needs for estimates of its own; smaller ones of a language are taken together, or judged by a wider group.
MIN_GROUP = 100
#: Squared distance from which a text is an outlier.  Rates of real text have longer tails than a normal law.
CUTOFF = 60.0
#: Words of average text that each rate is smoothed with, so that short texts are not judged by chance.
SMOOTHING = 50
#: Tasks that share the rows of a group in each concentration step.
SALTS = 16
#: Least spread of each rate: smaller differences are never odd.
FLOORS = (0.03, 0.05, 0.08, 0.08)

_RATES = ("x0", "x1", "x2", "x3")
_BLANK = r"[\x20\x09-\x0D]+"


def count_statistics(docs: DataFrame) -> DataFrame:
    """Count words, letters, symbols and repeats of every text (``doc_id``, ``lang``, ``source``, ``text``)."""
    size = REPEAT_WINDOW
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(
        "doc_id",
        "lang",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.array_remove(F.split(text, _BLANK), "").alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - size + 1, F.lit(0))) for k in range(size)]
    windows = F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(x))
    second = first.select(
        "doc_id",
        "lang",
        "source",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    third = second.withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)
    )
    twice = F.filter(
        "placed",
        lambda x, i: F.coalesce(x["h"] == F.get("placed", i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("placed", i + 1)["h"], F.lit(False)),
    )
    fourth = third.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("windows", "placed")
    covered = F.aggregate(
        F.transform("at", lambda x, i: F.least(F.lit(size), x - F.get("at", i - 1))),
        F.lit(0),
        lambda total, new: total + new,
    )
    return fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document; ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns one row per document with its counts, ``base_failed`` (under ten
    words, or over a fifth of them in repeated runs), ``distance`` (squared,
    null where none could be taken) and ``kept``.  A null text counts as
    empty.  A null language or source is a group like any other.  Groups too
    small for estimates are judged by those of their whole language, or else of
    all documents; a table too small for any, by the plain limits alone.
    Repeated rows stay; an empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    words = F.col("n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words)
    smooth = words + SMOOTHING
    counted = (
        count_statistics(docs)
        .withColumn("base_failed", failed)
        .withColumn("x0", F.log((F.col("word_chars") + 5 * SMOOTHING) / smooth))
        .withColumn("x1", F.sqrt(F.col("n_symbols") / smooth))
        .withColumn("x2", F.sqrt(F.col("n_repeat_words") / smooth))
        .withColumn("x3", F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 10)))
        .withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
        .checkpoint()
    )
    grouped = counted.join(_groups(counted), F.struct("lang", "source") == F.col("own")).drop("own")
    members = grouped.filter("not base_failed").select(F.explode("member_of").alias("group"), "salt", *_RATES)
    estimates = concentrated(members)
    judged = grouped.join(estimates, "group", "left").withColumn("distance", _distance())
    return judged.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"),
        "distance",
        "text_hash",
    )


def _groups(counted: DataFrame) -> DataFrame:
    """For each language and source (``own``): the ``group`` that judges its texts, and all whose estimates they enter (``member_of``)."""
    sources = counted.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = F.col("n") < MIN_GROUP
    languages = sources.groupBy(F.struct("lang").alias("language")).agg(
        F.sum("n").alias("n_language"), F.sum(F.when(small, F.col("n"))).alias("n_rest")
    )
    rest_small, language_small = F.col("n_rest") < MIN_GROUP, F.col("n_language") < MIN_GROUP
    anywhere = languages.agg(F.coalesce(F.bool_or(rest_small & language_small), F.lit(False)).alias("some_rare"))
    named = lambda kind, *columns: F.concat(F.lit(kind), F.to_json(F.array(*columns), {"ignoreNullFields": "false"}))
    language = named("all of ", "lang")
    group = F.when(~small, named("", "lang", "source")).when(~rest_small, named("rest of ", "lang")).when(~language_small, language).otherwise("all")
    wider = F.array(group, F.when(rest_small & ~language_small, language), F.when(F.col("some_rare"), F.lit("all")))
    return (
        sources.join(languages, F.struct("lang") == F.col("language"))
        .crossJoin(F.broadcast(anywhere))
        .select(F.struct("lang", "source").alias("own"), group.alias("group"), F.array_distinct(F.array_compact(wider)).alias("member_of"))
        .checkpoint()
    )


def concentrated(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each ``group`` of ``rows`` (x0, x1, ...).

    Returns ``group``, the centre ``m0...`` and the Cholesky factor ``l00...`` of
    the covariance.  Groups under ``MIN_GROUP`` rows have none.
    """
    rounded = [F.round(x, 3) for x in _RATES]  # few values, whatever the group's size
    starts = rows.groupBy("group").agg(
        F.count("*").alias("n"),
        *[F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}") for i, x in enumerate(rounded)],
        *_sums(),
    )
    starts = starts.filter(F.col("n") >= MIN_GROUP)
    robust = starts.select(
        "group",
        F.lit(0).alias("start"),
        *[F.col(f"q{i}")[1].alias(f"m{i}") for i in _range()],
        *[
            (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
            for i, j in _pairs()
        ],
    )
    classical = _moments(starts.withColumn("start", F.lit(1)), 1.0)
    found = _factored(robust.unionByName(classical))
    for _ in range(STEPS):
        found = _factored(_moments(_nearest(rows, found), consistency(len(_RATES), SUPPORT)))
    volume = sum(F.log(f"l{i}{i}") for i in _range())
    columns = [c for c in found.columns if c not in ("group", "start")]
    return found.groupBy("group").agg(F.min_by(F.struct(*columns), F.struct(volume, "start")).alias("best")).select("group", "best.*")


def _nearest(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Sums over the nearest rows of each group and start, up to the band of distance that completes them."""
    band = F.floor(8 * F.log2(_distance() + 1e-6)).cast("int")
    spread = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    bands = rows.join(spread, ["group", "salt"]).groupBy("group", "start", F.least(band, F.lit(400)).alias("band")).agg(F.count("*").alias("n"), *_sums())
    whole = Window.partitionBy("group", "start")
    before = whole.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    near = (
        bands.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("all", F.sum("n").over(whole))
        .filter(F.col("before") < SUPPORT * F.col("all"))
    )
    names = [f"s{i}" for i in _range()] + [f"s{i}{j}" for i, j in _pairs()]
    return near.groupBy("group", "start").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names])


def _range() -> range:
    return range(len(_RATES))


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in _range() for j in range(i + 1)]


def _sums() -> list[Column]:
    return [F.sum(f"x{i}").alias(f"s{i}") for i in _range()] + [
        F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _pairs()
    ]


def _moments(sums: DataFrame, scale: float) -> DataFrame:
    mean = [F.col(f"s{i}") / F.col("n") for i in _range()]
    return sums.select(
        "group",
        "start",
        *[mean[i].alias(f"m{i}") for i in _range()],
        *[(scale * (F.col(f"s{i}{j}") / F.col("n") - mean[i] * mean[j])).alias(f"c{i}{j}") for i, j in _pairs()],
    )


def _factored(moments: DataFrame) -> DataFrame:
    """Replace the covariance by its lower Cholesky factor, each variance raised by its floor."""
    for i, j in _pairs():
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        value = F.sqrt(F.greatest(rest + FLOORS[i] ** 2, F.lit(FLOORS[i] ** 2))) if i == j else rest / F.col(f"l{j}{j}")
        moments = moments.withColumn(f"l{i}{j}", value)
    return moments.drop(*[f"c{i}{j}" for i, j in _pairs()])


def _distance() -> Column:
    """Squared Mahalanobis distance of x0... from m0... under the factor l00..."""
    solved: list[Column] = []
    for i in _range():
        rest = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def consistency(dimensions: int, share: float) -> float:
    """What the covariance of a normal law's nearest ``share`` must be multiplied by; for even dimensions."""

    def below(x: float, k: int) -> float:  # chi-squared distribution with k degrees of freedom
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, dimensions) < share else (low, middle)
    return share / below(low, dimensions + 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(table_path(folder, "documents"))).drop("text_hash")
