"""Allow and block lists for URLs, matched by one bit-parallel wildcard automaton.

All rules are packed into the words of one bit mask and stepped together, a
byte of the URL at a time: each bit says that a rule's first so many letters
have been read.  A batch of URLs moves through the automaton side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.session import table_path

#: (host, path, verdict): the host with its subdomains, and paths that start so.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROWS_AT_ONCE = 8192


class Automaton:
    """Globs over whole strings: ``*`` stands for any run without ``/``, ``**`` for any run."""

    def __init__(self, globs: Sequence[str]) -> None:
        literals, loops, ends = [], [], []
        for glob in globs:
            letters, stars = [None], [0]
            rest = glob.encode()
            while rest:
                stars_here = len(rest) - len(rest.lstrip(b"*"))
                if stars_here:
                    stars[-1] = max(stars[-1], min(stars_here, 2))
                    rest = rest[stars_here:]
                else:
                    letters.append(rest[0])
                    stars.append(0)
                    rest = rest[1:]
            literals += letters
            loops += stars
            ends.append(len(literals) - 1)
        self.ends = np.array(ends, np.int64)
        states = np.array([-1 if x is None else x for x in literals], np.int64)
        kinds, letter = np.array(loops, np.int64), np.arange(256)[:, None]
        self.enter = _packed(states[None, :] == letter)
        self.stay = _packed((kinds[None, :] == 2) | ((kinds[None, :] == 1) & (letter != ord("/"))))
        self.start = _packed(states[None, :] == -1)[0]

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the position of the first glob that fits it, or -1."""
        found = np.full(len(texts), -1, np.int64)
        if len(self.ends):
            for i in range(0, len(texts), _ROWS_AT_ONCE):
                found[i : i + _ROWS_AT_ONCE] = self._first([t.encode() for t in texts[i : i + _ROWS_AT_ONCE]])
        return found

    def _first(self, texts: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")  # the texts still being read stay in front
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        now = np.tile(self.start, (len(texts), 1))
        open_ = len(texts)
        for at in range(int(sizes[0]) if len(sizes) else 0):
            while sizes[open_ - 1] <= at:
                open_ -= 1
            letters, old = data[begins[:open_] + at], now[:open_]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            now[:open_] = (moved & self.enter[letters]) | (old & self.stay[letters])
        hits = now[:, self.ends >> 6] >> (self.ends & 63).astype(np.uint64) & np.uint64(1)
        found = np.empty(len(texts), np.int64)
        found[order] = np.where(hits.any(axis=1), hits.argmax(axis=1), -1)
        return found


def _packed(bits: np.ndarray) -> np.ndarray:
    rows = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    otherwise: str = "allow",
) -> DataFrame:
    """Give each page the verdict of the longest rule that fits its URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  A rule
    fits its host and all subdomains if the path starts with the rule's path.
    Of equally long rules the first wins.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict`` (then ``otherwise``).
    A null URL, or one without ``://``, has an empty host and path and fits no
    rule.  Repeated pages stay; an empty table gives an empty one.
    """
    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    automaton = Automaton([f"*.{host}{path}**" for host, path, _ in ranked])

    @F.pandas_udf("int")
    def fitting(canonical: pd.Series) -> pd.Series:
        return pd.Series(automaton.first_match(canonical.tolist()), dtype="int32")

    names = F.array(*[F.lit(host + path) for host, path, _ in ranked]).cast("array<string>")
    verdicts = F.array(*[F.lit(verdict) for *_, verdict in ranked]).cast("array<string>")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    placed = parts.withColumn("_rule", fitting(F.concat(F.lit("."), "host", "path")))
    return placed.select(
        "page_id",
        "host",
        "path",
        F.get(names, F.col("_rule")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("_rule")), F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page by the standing allow and block rules."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))


#: The same verdicts in DuckDB SQL.
PAGE_VERDICTS_SQL = """
with rules(rule_host, rule_path, verdict) as (
  values ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts as (
  select page_id,
    translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path
  from pages
)
select page_id, host, path,
  (select max_by(rule_host || rule_path, length(rule_host || rule_path)) from rules
   where ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)) as rule,
  coalesce((select max_by(verdict, length(rule_host || rule_path)) from rules
   where ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)), 'allow') as verdict
from parts
"""
