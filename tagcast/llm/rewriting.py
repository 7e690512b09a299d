"""Take chosen pieces (lines, sentences) out of the texts of a table, and write the steps that lead there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Lets go of an execution's shuffle files at its end.
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it again; its shuffle files go once it is written, not at some later time."""
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE, "false")
    conf.set(_RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_RELEASE, before)
    return df.sparkSession.read.parquet(path)


def document_key() -> list[Column]:
    """What tells documents apart: rows equal in id and text are one document."""
    return [F.col("doc_id").cast("long").alias("key_id"), F.xxhash64("text").alias("key_text")]


def without_pieces(docs: DataFrame, dropped: DataFrame, split: Callable[[Column], Column], glue: str) -> DataFrame:
    """``docs`` with the pieces in ``dropped`` (key_id, key_text, piece) taken out of ``text``.

    All columns and rows stay, also of documents left without text.  A column
    ``n_chars`` is set anew where the text changed.
    """
    lists = dropped.groupBy("key_id", "key_text").agg(F.collect_set("piece").alias("gone"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), *document_key())
    same = rows.key_id.eqNullSafe(lists.key_id) & (rows.key_text == lists.key_text)
    changing = F.when(F.col("gone").isNotNull(), F.col("doc.text"))  # the others need no splitting
    joined = rows.join(lists, same, "left").select("doc", "gone", split(changing).alias("pieces"))
    left = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("pieces", i)), glue)
    )
    changed = joined.select("doc", "gone", text.alias("new_text"))
    columns = {c: F.col("doc").getField(c) for c in docs.columns} | {"text": F.col("new_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("gone").isNull(), columns["n_chars"]).otherwise(F.length("new_text").cast("long"))
    return changed.select(*[c.alias(name) for name, c in columns.items()])
