"""Message routing as joins: fanout, direct and topic exchanges, and binding lifetimes.

Messages are (msg_id, ts, channel, routing_key, body); bindings are (subscriber, channel,
binding_key); subscriptions are spans (subscriber, bound_at, unbound_at) during which a
subscriber's queue is bound. Bindings and spans are dimension-sized: they are broadcast
after a size check, so the message side is never shuffled to route it and a hot routing
key costs no more than a cold one. A subscriber receives a message at most once however
many of its bindings or spans match, because every join runs against distinct bindings
(or compiled per-subscriber patterns) and span checks are semi joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.topics import pattern_regex, topic_matches
from tessera.operators.skew import hot_keys, salted_join
from tessera.session import bounded_broadcast, fits_broadcast, materialize

# The defaults the publishers fill in: a direct sender's severity, a topic sender's key
# and the body of a message sent without text.
DIRECT_DEFAULT_KEY = "info"
TOPIC_DEFAULT_KEY = "anonymous.info"
DEFAULT_BODY = "Hello World!"

MESSAGE_COLUMNS = ["msg_id", "ts", "channel", "routing_key", "body"]


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per msg_id, with ``columns`` (default: all) besides msg_id.

    A redelivered copy carries the original's content. Should two rows share an id with
    different content, the batch form keeps a fixed one: the original rather than a
    redelivery, then the earliest publish time, then the smallest content. A stream keeps
    the first copy that arrives, as a consumer that has seen the id would. Naming only the
    columns a job needs keeps wide bodies out of the shuffle and sort.
    """
    output = messages.columns if columns is None else ["msg_id"] + [c for c in columns if c != "msg_id"]
    if columns is not None:
        keep = [c for c in ("redelivered", "ts") if c in messages.columns and c not in columns]
        messages = messages.select("msg_id", *keep, *output[1:])
    if messages.isStreaming:
        return messages.dropDuplicates(["msg_id"]).select(*output)
    preferred = [c for c in ("redelivered", "ts") if c in messages.columns]
    rest = [c for c in messages.columns if c != "msg_id" and c not in preferred]
    best = F.min(F.struct(*preferred, *rest)).alias("_best")
    chosen = messages.groupBy("msg_id").agg(best)
    return chosen.select(*[F.col("msg_id") if c == "msg_id" else F.col(f"_best.{c}").alias(c) for c in output])


def published_messages(messages: DataFrame) -> DataFrame:
    """Each published message once; works on tables and streams.

    Only rows that agree in every message column are copies, so an id that was used again for
    other content names another message, and the order of arrival changes nothing. A stream
    remembers a message by its id and a 256-bit hash of the rest, not by its body.
    """
    messages = messages.select(*MESSAGE_COLUMNS)
    if not messages.isStreaming:
        return messages.dropDuplicates(MESSAGE_COLUMNS)
    rest = [F.unix_micros("ts").cast("string"), *(F.col(c) for c in MESSAGE_COLUMNS if c not in ("msg_id", "ts"))]
    hashes = [F.coalesce(F.sha2(value, 256), F.lit("null")) for value in rest]
    return (messages.withColumn("content", F.unhex(F.sha2(F.concat_ws(" ", *hashes), 256)))
            .dropDuplicates(["msg_id", "content"]).drop("content"))


def with_kinds(messages: DataFrame, exchanges: DataFrame, small: bool | None = None) -> DataFrame:
    """Add each message's channel ``kind`` (null for channels that were never declared)."""
    kinds = bounded_broadcast(exchanges.select("channel", "kind").dropDuplicates(["channel"]), small=small)
    return messages.join(kinds, "channel", "left")


def with_defaults(messages: DataFrame, kind: str = "kind") -> DataFrame:
    """Fill a null key with the direct or topic default and a null or empty body.

    An empty key stays empty; keys on other kinds of channel stay as published.
    """
    body = F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit(DEFAULT_BODY)).otherwise(F.col("body"))
    return with_default_keys(messages, kind).withColumn("body", body)


def with_default_keys(messages: DataFrame, kind: str = "kind") -> DataFrame:
    """Only the key defaults: bodies are routed as published."""
    k = F.col(kind)
    key = (F.when(F.col("routing_key").isNotNull(), F.col("routing_key"))
           .when(k == "direct", F.lit(DIRECT_DEFAULT_KEY))
           .when(k == "topic", F.lit(TOPIC_DEFAULT_KEY)))
    return messages.withColumn("routing_key", key)


# ---------------------------------------------------------------- exchanges

def route_fanout(messages: DataFrame, bindings: DataFrame, small: bool | None = None) -> DataFrame:
    """Every subscriber with any binding on a message's channel gets it; keys are ignored.

    ``small`` passes on an earlier size check of the bindings (None: check here). Above the
    broadcast limit the join is shuffled, with busy channels salted.
    """
    subscribers = bindings.select("channel", "subscriber").distinct()
    if small is None:
        small = fits_broadcast(subscribers)
    if small:
        return messages.join(F.broadcast(subscribers), "channel")
    return _salted(messages, subscribers, ["channel"])


def _salted(messages: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """A shuffle join of messages with a large side, hot keys split (see ``operators.skew``)."""
    if messages.isStreaming:
        return messages.join(side, keys)
    return salted_join(messages, side, keys, hot_keys(messages.select(*keys), keys),
                       salt_by="msg_id" if "msg_id" in messages.columns else "ts")


def route_direct(messages: DataFrame, bindings: DataFrame, small: bool | None = None) -> DataFrame:
    """Deliver when the routing key equals one of the subscriber's keys on that channel."""
    keys = bindings.select("channel", F.col("binding_key").alias("routing_key"), "subscriber").distinct()
    if small is None:
        small = fits_broadcast(keys)
    if small:
        return messages.join(F.broadcast(keys), ["channel", "routing_key"])
    return _salted(messages, keys, ["channel", "routing_key"])


def compiled_patterns(bindings: DataFrame) -> DataFrame:
    """channel, subscriber, regex: one alternation of all of a subscriber's patterns."""
    per_pattern = (bindings.select("channel", "subscriber", "binding_key").distinct()
                   .select("channel", "subscriber", pattern_regex(F.col("binding_key")).alias("_re")))
    return (per_pattern.groupBy("channel", "subscriber")
            .agg(F.array_join(F.array_sort(F.collect_set(F.concat(F.lit("(?:"), "_re", F.lit(")")))), "|")
                 .alias("regex")))


def route_topic_per_message(messages: DataFrame, bindings: DataFrame, small: bool | None = None) -> DataFrame:
    """Topic routing that tests every message against its channel's compiled patterns.

    Works on streams (a stream-static join). Its cost grows with messages times
    subscribers per channel; batch jobs use ``route_topic``, which matches distinct keys.
    """
    patterns = bounded_broadcast(compiled_patterns(bindings), small=small)
    joined = messages.join(patterns, "channel")
    return joined.where(topic_matches(F.col("routing_key"), F.col("regex"))).drop("regex")


def key_pattern_matches(keys: DataFrame, bindings: DataFrame, small: bool | None = None) -> DataFrame:
    """For distinct (channel, routing_key) rows: every distinct binding whose pattern matches.

    Returns channel, routing_key, subscriber, binding_key.
    """
    patterns = bounded_broadcast(bindings.select("channel", "subscriber", "binding_key").distinct()
                                 .withColumn("_re", pattern_regex(F.col("binding_key"))), small=small)
    return (keys.join(patterns, "channel")
            .where(topic_matches(F.col("routing_key"), F.col("_re"))).drop("_re"))


def key_routes(keys: DataFrame, bindings: DataFrame, small: bool | None = None) -> DataFrame:
    """channel, routing_key, subscriber for every distinct key some pattern delivers.

    ``keys`` may be any rows with (channel, routing_key), duplicates included: only their
    distinct pairs are matched. The table is materialized in the checkpoint folder, so
    its size check and its use read it once.
    """
    distinct_keys = keys.select("channel", "routing_key").where(F.col("routing_key").isNotNull()).distinct()
    routes = key_pattern_matches(distinct_keys, bindings, small).select("channel", "routing_key", "subscriber")
    return materialize(routes.distinct())


def route_topic(messages: DataFrame, bindings: DataFrame, keys: DataFrame | None = None,
                small: bool | None = None, routes_small: bool | None = None) -> DataFrame:
    """Deliver when the dotted key matches any of the subscriber's patterns on that channel.

    Patterns are tested once per distinct key, not once per message; the resulting
    (channel, key, subscriber) table is then equi-joined to the messages, broadcast when
    small, else shuffled with the hottest keys salted. ``keys`` can supply the keys from a
    cheaper projection of the same messages (by default they come from ``messages``).
    """
    routes = key_routes(messages if keys is None else keys, bindings, small)
    if routes_small is None:
        routes_small = fits_broadcast(routes)
    if routes_small:
        return messages.join(F.broadcast(routes), ["channel", "routing_key"])
    return _salted(messages, routes, ["channel", "routing_key"])


# ---------------------------------------------------------------- binding lifetimes

def live_spans(subscriptions: DataFrame) -> DataFrame:
    """Spans that can contain a message: bound_at < unbound_at, or never unbound."""
    return subscriptions.where(F.col("unbound_at").isNull() | (F.col("bound_at") < F.col("unbound_at")))


def within_subscription(deliveries: DataFrame, subscriptions: DataFrame, ts: str = "ts",
                        small: bool | None = None) -> DataFrame:
    """Keep deliveries whose subscriber had a span with bound_at <= ts < unbound_at.

    A semi join: a delivery stays once however many spans contain it.
    """
    spans = bounded_broadcast(live_spans(subscriptions)
                              .select(F.col("subscriber").alias("_sub"), "bound_at", "unbound_at"), small=small)
    cond = ((deliveries["subscriber"] == spans["_sub"]) & (spans["bound_at"] <= deliveries[ts])
            & (spans["unbound_at"].isNull() | (deliveries[ts] < spans["unbound_at"])))
    return deliveries.join(spans, cond, "left_semi")


def merged_spans(subscriptions: DataFrame) -> DataFrame:
    """subscriber, start, end: each subscriber's bound time as disjoint intervals.

    Overlapping or touching spans merge (gaps and islands over the small span table);
    ``end`` is null for an interval that is still open.
    """
    spans = live_spans(subscriptions).select("subscriber", F.col("bound_at").alias("start"),
                                             F.col("unbound_at").alias("end"))
    far = F.coalesce(F.col("end"), F.lit("9999-12-31 00:00:00").cast("timestamp"))
    by_sub = Window.partitionBy("subscriber").orderBy("start", far)
    earlier = by_sub.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (spans.withColumn("_far", far)
               .withColumn("_reach", F.max("_far").over(earlier))
               .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("start") > F.col("_reach")), 1)
                           .otherwise(0))
               .withColumn("_island", F.sum("_new").over(by_sub.rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow))))
    islands = flagged.groupBy("subscriber", "_island").agg(F.min("start").alias("start"),
                                                           F.max("_far").alias("_far"))
    return islands.select("subscriber", "start",
                          F.when(F.col("_far") < F.lit("9999-12-31 00:00:00").cast("timestamp"),
                                 F.col("_far")).alias("end"))


def _day(ts):
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")


#: Later than any message: where intervals that are still open end.
_NEVER = 2 ** 63 - 1


def segment_starts(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``messages`` with each ``ts`` replaced by the start of its time segment.

    Segments are cut wherever a span begins or ends, and at midnight. All messages of a segment
    meet the same bound subscribers, so they can be counted before they are routed. A message
    is joined to one row, the sorted cuts of its day.
    """
    cuts = (live_spans(subscriptions).select(F.explode(F.array("bound_at", "unbound_at")).alias("_cut"))
            .where(F.col("_cut").isNotNull())
            .groupBy(_day(F.col("_cut")).alias("_day")).agg(F.collect_set("_cut").alias("_cuts")))
    midnight = F.timestamp_micros(F.col("_day") * F.lit(86_400_000_000))
    last_cut = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("ts")))
    return (messages.withColumn("_day", _day(F.col("ts"))).join(bounded_broadcast(cuts), "_day", "left")
            .withColumn("ts", F.coalesce(last_cut, midnight)).drop("_day", "_cuts"))


def bound_message_counts(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """subscriber, messages published while bound (0 if none), spans = its span rows.

    Messages are counted for each time segment. An interval then holds the messages before its
    end less those before its start, so messages are never joined to subscribers.
    """
    islands = merged_spans(subscriptions).select(
        "subscriber", "start", F.coalesce("end", F.timestamp_micros(F.lit(_NEVER))).alias("end"))
    counted = (segment_starts(messages.where(F.col("ts").isNotNull()).select("ts"), subscriptions)
               .groupBy("ts").agg(F.count(F.lit(1)).alias("n")))
    borders = islands.select(F.explode(F.array("start", "end")).alias("ts"), F.lit(0).cast("long").alias("n"))
    points = materialize(counted.unionByName(borders).groupBy(_day(F.col("ts")).alias("_day"), "ts")
                         .agg(F.sum("n").alias("n")))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per day: the only window that sees them all.
    days = points.groupBy("_day").agg(F.sum("n").alias("n")).select(
        "_day", earlier(Window.orderBy("_day")).alias("_days"))
    before = (points.withColumn("_hours", earlier(Window.partitionBy("_day").orderBy("ts"))).join(days, "_day")
              .select("ts", (F.col("_days") + F.col("_hours")).alias("before")))
    ends = (islands.select("subscriber", F.explode(F.map_from_arrays(F.array(F.lit(-1), F.lit(1)), F.array("start", "end")))
                           .alias("sign", "ts")))
    totals = ends.join(before, "ts").groupBy("subscriber").agg(F.sum(F.col("sign") * F.col("before")).alias("messages"))
    span_rows = subscriptions.groupBy("subscriber").agg(F.count(F.lit(1)).alias("spans"))
    return (span_rows.join(totals, "subscriber", "left")
            .select("subscriber", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.col("spans").cast("bigint")))


# ---------------------------------------------------------------- declared routing

def declared_routes(keys: DataFrame, bindings: DataFrame, exchanges: DataFrame, small_exchanges: bool) -> DataFrame:
    """channel, match, subscriber for channels of every kind, stored once.

    ``match`` is the routing key that a subscriber gets on direct and topic channels, and
    empty on fanout channels, where keys do not count. ``keys`` holds the (channel,
    routing_key) rows to route, repeats included; only distinct ones are tested.
    """
    small = fits_broadcast(bindings)
    bound = with_kinds(bindings.select("channel", "subscriber", "binding_key").distinct(), exchanges, small_exchanges)
    exact = bound.where(F.col("kind").isin("fanout", "direct")).select(
        "channel", F.when(F.col("kind") == "direct", F.col("binding_key")).otherwise("").alias("match"), "subscriber")
    topic_keys = (with_default_keys(with_kinds(keys.select("channel", "routing_key").distinct(), exchanges, small_exchanges))
                  .where(F.col("kind") == "topic").select("channel", "routing_key").distinct())
    matched = key_pattern_matches(topic_keys, bindings, small).select(
        "channel", F.col("routing_key").alias("match"), "subscriber")
    return materialize(exact.unionByName(matched).distinct())


def _with_match(messages: DataFrame, exchanges: DataFrame, small: bool) -> DataFrame:
    """Add ``kind`` and what ``declared_routes`` calls ``match``; null if the channel does not route."""
    match = (F.when(F.col("kind") == "fanout", F.lit(""))
             .when(F.col("kind").isin("direct", "topic"), F.col("routing_key")))
    return with_default_keys(with_kinds(messages, exchanges, small)).withColumn("match", match)


def route_by_kind(messages: DataFrame, bindings: DataFrame, exchanges: DataFrame,
                  keys: DataFrame | None = None) -> DataFrame:
    """Route every message by its channel's declared kind (fanout, direct or topic).

    Null keys take the direct and topic defaults first; queue channels and channels that
    were never declared are not routed. Returns the columns of ``messages`` and ``subscriber``.
    ``keys`` optionally supplies (channel, routing_key) rows of the same messages from a
    cheaper source than ``messages``. All kinds share one table of routes and one join.
    """
    small = fits_broadcast(exchanges)
    routes = declared_routes(messages if keys is None else keys, bindings, exchanges, small)
    typed = _with_match(messages, exchanges, small)
    if fits_broadcast(routes):
        routed = typed.join(F.broadcast(routes), ["channel", "match"])
    else:
        routed = _salted(typed, routes, ["channel", "match"])
    return routed.select(*messages.columns, "subscriber")


def undelivered(messages: DataFrame, bindings: DataFrame, exchanges: DataFrame,
                keys: DataFrame | None = None) -> DataFrame:
    """Messages on direct and topic channels that no binding of their channel matches."""
    small = fits_broadcast(exchanges)
    routes = declared_routes(messages if keys is None else keys, bindings, exchanges, small)
    typed = _with_match(messages, exchanges, small).where(F.col("kind").isin("direct", "topic"))
    return typed.join(bounded_broadcast(routes.select("channel", "match").distinct()), ["channel", "match"], "left_anti")
