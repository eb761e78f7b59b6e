"""Drop lines that many documents share, such as menus, notices and footers.

Every document's lines are exploded and hashed, and the documents holding a hash are counted.
A line over the threshold stays only in the document with the largest id; each other document
is put together again from the lines between those it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import lower_ascii, stored
from tessera.operators.skew import salted_join
from tessera.session import broadcast_if, fits_broadcast

#: White space stripped from both ends of a line before lines are compared.
MARGIN = " \t\n\x0b\f\r"

#: A line held by this share of all holders or more is spread over several tasks.
HOT_SHARE = 0.001


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Each document's id, remaining text, number of lines and how many of them were dropped.

    ``docs`` has the columns ``doc_id`` and ``text``; others are ignored. Lines are compared
    without white space around them and with A-Z in lower case; shorter ones than ``min_chars``
    code points always stay. All lines of a text of any length count, and a null text is one
    empty line. Every row counts as a document. Rows that repeat the largest id of a line all
    keep it, and a document without an id keeps all its lines. No rows give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    keys = F.transform(F.split("text", "\n"), lambda line: _key(line, min_chars))
    once = F.array_distinct(F.array_compact(keys))
    common = stored(
        texts.select("doc_id", F.explode(once).alias("key")).groupBy("key")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper")).where(F.col("holders") >= min_docs),
        "common-lines")
    places = texts.select("doc_id", "digest", F.posexplode(keys).alias("place", "key")).where("key is not null")
    lost = stored(
        _with_keeper(places, common).where("doc_id < keeper").groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_set("place")).alias("lost")), "lost-lines")
    texts = texts.join(broadcast_if(lost, fits_broadcast(lost)), ["doc_id", "digest"], "left")
    texts = texts.withColumn("lines", F.split("text", "\n"))
    before = F.concat(F.array(F.lit(-1)), "lost")
    after = F.concat("lost", F.array(F.size("lines")))
    rest = F.flatten(F.zip_with(before, after, lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    return texts.select(
        "doc_id", F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"))


def _key(line: Column, min_chars: int) -> Column:
    """The hash that stands for a line, null for a short one."""
    line = F.btrim(line, F.lit(MARGIN))
    return F.when(F.char_length(line) >= min_chars, F.md5(lower_ascii(line)))


def _with_keeper(places: DataFrame, common: DataFrame) -> DataFrame:
    """The places of common lines, each with the largest id holding its line."""
    keepers = common.select("key", "keeper")
    if fits_broadcast(keepers):
        return places.join(F.broadcast(keepers), "key")
    total = common.agg(F.sum("holders")).first()[0]
    hot = common.select("key", (F.col("holders") / total).alias("share")).where(F.col("share") >= HOT_SHARE)
    return salted_join(places, keepers, ["key"], hot, salt_by="doc_id")
