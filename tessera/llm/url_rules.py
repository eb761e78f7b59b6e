"""Judge URLs by rules for hosts and path prefixes, with one sorted sweep.

A rule for a host and a path prefix covers an interval of sorted paths below that host. URLs
and the ends of the intervals are sorted together. Walking through them, a rule's start
pushes it on a stack and its end pops it, so the top of the stack is the longest rule that
covers a URL. A URL takes part once for each parent domain of its host that has rules.

The stack needs no state of its own: its height is a running sum, and its top is the last
rule that was pushed to the current height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Groups of URLs for each shuffle partition, so that their sizes even out.
GROUPS_PER_PARTITION = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def reversed_labels(host: Column) -> Column:
    """A host's labels from the top domain down."""
    return F.reverse(F.split(host, "\\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Each page's id, host, path, the longest rule that fits it and the verdict.

    ``rules`` has columns host, path and verdict. A rule fits its host and all subdomains when
    the path starts with the rule's path. ``rule`` is its host and path together; without a
    fitting rule it is null and the verdict is ``otherwise``. Of equal rules the greatest
    verdict counts. Null and malformed URLs have an empty host and path; repeated rows are
    judged one by one; other columns are ignored.
    """
    host, path = host_and_path(pages[url_column])
    urls = stored(pages.select(F.monotonically_increasing_id().alias("row"), pages[id_column].alias("id"),
                               host.alias("host"), path.alias("path")), "urls")
    domains = (rules.groupBy(reversed_labels(F.col("host")).alias("labels"), F.col("path"))
               .agg(F.max("verdict").alias("verdict"), F.first("host").alias("host"))
               .withColumn("domain", F.array_join("labels", ".")))
    deepest = domains.agg(F.max(F.size("labels"))).first()[0] or 0
    labels = F.slice(reversed_labels(F.col("host")), 1, deepest)
    below = urls.select("row", F.col("path"), F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1))),
        lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("domain"))

    groups = _groups(below, domains, urls.sparkSession)
    candidates = below.join(groups, "domain").select(
        "domain", F.pmod(F.xxhash64("row"), "groups").alias("group"), F.encode("path", "UTF-8").alias("at"),
        F.lit(1).alias("turn"), F.lit(0).alias("step"), "row", F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"))
    at = F.encode("path", "UTF-8")
    # No UTF-8 text holds the byte FF, so with it the end sorts behind every path of the rule.
    ends = F.array(F.struct(at.alias("at"), F.lit(0).alias("turn"), F.lit(1).alias("step")),
                   F.struct(F.concat(at, F.lit(b"\xff")).alias("at"), F.lit(2).alias("turn"), F.lit(-1).alias("step")))
    borders = (domains.join(groups, "domain")
               .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
               .select("domain", "group", F.inline(ends), F.lit(None).cast("long").alias("row"),
                       F.concat("host", "path").alias("rule"), "verdict"))

    sweep = Window.partitionBy("domain", "group").orderBy("at", "turn")
    level = Window.partitionBy("domain", "group", "height").orderBy("at", "turn")
    pushed = F.when(F.col("step") == 1, F.struct("rule", "verdict"))
    fits = (candidates.unionByName(borders)
            .withColumn("height", F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("top", F.last(pushed, ignorenulls=True).over(
                level.rowsBetween(Window.unboundedPreceding, 0)))
            .where("row IS NOT NULL AND height > 0")
            .select("row", F.struct(F.length("top.rule").alias("length"), "top.rule", "top.verdict").alias("fit")))

    no_url = F.lit(None)
    judged = (urls.withColumn("fit", no_url.cast(fits.schema["fit"].dataType)).withColumn("own", F.lit(True))
              .unionByName(fits, allowMissingColumns=True)
              .groupBy("row").agg(*(F.max(c).alias(c) for c in ("id", "host", "path", "fit"))))
    return judged.select(F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"))


def _groups(below: DataFrame, domains: DataFrame, spark) -> DataFrame:
    """How many groups each domain's URLs are dealt into, by its share of all of them."""
    counts = stored(below.join(domains.select("domain").distinct(), "domain").groupBy("domain").count(), "domains")
    wanted = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum("count")).first()[0] or 1
    return counts.select("domain", F.ceil(F.col("count") * wanted / F.lit(total)).alias("groups"))
