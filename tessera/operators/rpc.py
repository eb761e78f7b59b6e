"""Request and reply: answering Fibonacci requests and correlating replies with requests.

A request is named by (correlation_id, reply_to); retried copies are one request, sent at
its earliest ts. A reply matches a request when both names are equal (case-sensitive).
Both sides grow with traffic, so they are joined by a shuffle on the pair of names, which
spreads even a busy reply queue over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.fibonacci import fibonacci_table, leading_integer
from tessera.session import materialize

NAME = ["correlation_id", "reply_to"]

HOUR = 3_600_000_000
DAY = 24 * HOUR


def stable_correlation_id(*columns: str) -> Column:
    """A correlation id hashed from a stable request key (SHA-256 of the key's columns).

    Retries of the same request get the same id, unlike a random one, so replies to any
    attempt match. Null key columns are kept apart from empty ones.
    """
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """correlation_id, reply_to, first_ts, attempts (rows, retries included)."""
    return requests.groupBy(*NAME).agg(F.min("ts").alias("first_ts"),
                                       F.count(F.lit(1)).alias("attempts"))


def answer_requests(requests: DataFrame) -> DataFrame:
    """correlation_id, reply_to, body, n, result = fib(n) for each distinct request body."""
    asked = requests.select(*NAME, "body").distinct().withColumn("n", leading_integer(F.col("body")))
    # 93 rows at most: a broadcast lookup instead of computing per request.
    table = F.broadcast(fibonacci_table(requests.sparkSession))
    return asked.join(table, "n", "left").select(*NAME, "body", "n", "result")


def correlate(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per matched (request, reply row): names, request_ts, reply_ts, reply_body."""
    reqs = distinct_requests(requests).select(*NAME, F.col("first_ts").alias("request_ts"))
    reps = replies.select(*NAME, F.col("ts").alias("reply_ts"), F.col("body").alias("reply_body"))
    return reqs.join(reps, NAME).select(*NAME, "request_ts", "reply_ts", "reply_body")


def pending(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests with no matching reply: names, first_ts, attempts."""
    return distinct_requests(requests).join(replies.select(*NAME), NAME, "left_anti")


def reply_summary(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per answered request: first_ts, replies, first_reply_ts, last_reply_ts."""
    reps = replies.groupBy(*NAME).agg(F.count(F.lit(1)).alias("replies"),
                                      F.min("ts").alias("first_reply_ts"),
                                      F.max("ts").alias("last_reply_ts"))
    return distinct_requests(requests).join(reps, NAME)


def round_trip_latency(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Microseconds from a request's first ts to its first reply (negative kept), replies."""
    s = reply_summary(requests, replies)
    return s.select(*NAME, (F.unix_micros("first_reply_ts") - F.unix_micros("first_ts")).alias("latency_us"),
                    "replies")


def _ranked_latencies(latencies: DataFrame, percents: dict[str, int]) -> DataFrame:
    """day and, for each name and percentage p of a day's n latencies, the one at rank ceil(p * n / 100).

    Latencies are counted, then ranked within each second; the counts of whole seconds add what
    lies before, so one busy day is ranked by many tasks.
    """
    counts = materialize(latencies.groupBy("day", "latency_us").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("second", F.floor(F.col("latency_us") / 1_000_000)))
    earlier = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (counts.groupBy("day", "second").agg(F.sum("n").alias("n"))
               .select("day", "second", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                       F.sum("n").over(Window.partitionBy("day")).alias("total")))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("day", "second").orderBy("latency_us"))
    ranked = counts.join(seconds, ["day", "second"]).withColumn("rank", rank)
    return ranked.groupBy("day").agg(*[
        F.min(F.when(F.col("rank") * 100 >= F.col("total") * p, F.col("latency_us"))).alias(name)
        for name, p in percents.items()])


def daily_service(requests: DataFrame, replies: DataFrame, timeout_us: int) -> DataFrame:
    """Per UTC day of sending: requests, those answered in time, late or never, median_us and p95_us."""
    latency = round_trip_latency(requests, replies).select(*NAME, "latency_us")
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_ts") / 86_400_000_000).cast("int"))
    # Null names match no reply, as in every other report.
    sent = materialize(distinct_requests(requests).join(latency, NAME, "left").select(day.alias("day"), "latency_us"))
    totals = sent.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("latency_us") <= timeout_us).alias("in_time"),
        F.count_if(F.col("latency_us") > timeout_us).alias("late"),
        F.count_if(F.col("latency_us").isNull()).alias("unanswered"))
    ranks = _ranked_latencies(sent.where(F.col("latency_us").isNotNull()), {"median_us": 50, "p95_us": 95})
    return totals.join(ranks, "day", "left")


def _begin(moment: Column, size: int) -> Column:
    """The last multiple of ``size`` microseconds up to a moment."""
    return moment - F.pmod(moment, F.lit(size))


def waits(requests: DataFrame, replies: DataFrame, timeout_us: int) -> DataFrame:
    """begin and end, in microseconds, of each call's wait for its first reply or the timeout.

    Requests with equal names and ts are one call. Names are split into slots as long as the
    timeout; a reply is looked up in its own slot and the one before, so one busy name is
    handled by many tasks.
    """
    at = F.unix_micros("ts")
    calls = requests.select(*NAME, at.alias("at")).distinct().select(
        *NAME, "at", _begin(F.col("at"), timeout_us).alias("slot"), F.lit(None).cast("long").alias("reply"))
    slot = _begin(F.col("at"), timeout_us)
    answers = replies.select(*NAME, at.alias("at")).distinct().select(
        *NAME, "at", F.explode(F.array(slot, slot - timeout_us)).alias("slot"), F.col("at").alias("reply"))
    later = (Window.partitionBy(*NAME, "slot").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (calls.unionByName(answers).withColumn("first_reply", F.min("reply").over(later)).where("reply IS NULL")
            .select(F.col("at").alias("begin"), F.least("first_reply", F.col("at") + timeout_us).alias("end"))
            .where("begin < end"))


def peak_load(requests: DataFrame, replies: DataFrame, timeout_us: int) -> DataFrame:
    """Per UTC day with a waiting call: the most calls waiting at once, and the first moment of that.

    Waits are cut at full hours, so that each hour is counted on its own.
    """
    hours = F.sequence(_begin(F.col("begin"), HOUR), _begin(F.col("end") - 1, HOUR), F.lit(HOUR))
    pieces = waits(requests, replies, timeout_us).select("begin", "end", F.explode(hours).alias("hour"))
    changes = pieces.select("hour", F.inline(F.array(
        F.struct(F.greatest("begin", "hour").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))))
    moments = changes.where(F.col("moment") < F.col("hour") + HOUR).groupBy("hour", "moment").agg(F.sum("change").alias("change"))
    waiting = F.sum("change").over(Window.partitionBy("hour").orderBy("moment"))
    most = F.max(F.struct("waiting", (-F.col("moment")).alias("earlier"))).alias("most")
    return (moments.withColumn("waiting", waiting)
            .groupBy(F.date_from_unix_date((_begin(F.col("hour"), DAY) / DAY).cast("int")).alias("day")).agg(most)
            .select("day", F.col("most.waiting").alias("peak"), F.timestamp_micros(-F.col("most.earlier")).alias("peak_at")))


def duplicate_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests answered two or more times on their own queue."""
    return (reply_summary(requests, replies).where(F.col("replies") >= 2)
            .select(*NAME, "replies", "first_reply_ts", "last_reply_ts"))


def orphan_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies matching no request, with reason 'wrong_queue' or 'unknown_id'."""
    names = requests.select(*NAME).distinct()
    orphans = replies.join(names, NAME, "left_anti")
    known_ids = requests.select("correlation_id").distinct().withColumn("_known", F.lit(True))
    return (orphans.join(known_ids, "correlation_id", "left")
            .select(*NAME, "ts", "body",
                    F.when(F.col("_known"), F.lit("wrong_queue")).otherwise(F.lit("unknown_id")).alias("reason")))
