"""Batch message jobs over ``broker_messages``, ``bindings``, ``subscriptions`` and ``exchanges``.

Every job reads each distinct msg_id once (a redelivery carries the original's content)
and routes with the joins of ``tessera.operators.routing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.topics import pattern_regex, topic_matches
from tessera.operators import routing as R
from tessera.operators.incidents import incidents
from tessera.operators.missed import missed_messages
from tessera.operators.span_extremes import span_extremes
from tessera.operators.tasks import with_costs, workload_by_day
from tessera.operators.vectors import running_extremes
from tessera.plans.vector_jobs import DECODED_SQL, message_extremes
from tessera.plans.vector_jobs import distinct_messages as distinct_vector_messages
from tessera.sources.tables import read_table


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "broker_messages")


def _messages(spark, data_dir, columns: list[str] | None = None):
    return R.distinct_messages(_raw(spark, data_dir), columns)


_ROUTING_COLUMNS = ["ts", "channel", "routing_key"]


def _keys(spark, data_dir):
    """(channel, routing_key) of every logged row: a two-column scan, no deduplication."""
    return _raw(spark, data_dir).select("channel", "routing_key")


def _bindings(spark, data_dir):
    return read_table(spark, data_dir, "bindings")


def _spans(spark, data_dir):
    return read_table(spark, data_dir, "subscriptions")


def _exchanges(spark, data_dir):
    return read_table(spark, data_dir, "exchanges")


def _on_channel(messages: DataFrame, channel: str) -> DataFrame:
    return messages.where(F.col("channel") == channel)


def _channel_messages(spark, data_dir, channel: str, columns: list[str] | None = None):
    """Each distinct msg_id of one channel once; the channel filter reaches the scan."""
    return R.distinct_messages(_on_channel(_raw(spark, data_dir), channel), columns)


def _channel_log(spark, data_dir, channel: str):
    """What was published on one channel, without redelivered copies."""
    return R.published_messages(_on_channel(_raw(spark, data_dir), channel))


def message_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the publishers' default key and body filled in."""
    typed = R.with_kinds(_messages(spark, data_dir), _exchanges(spark, data_dir))
    return R.with_defaults(typed).select("msg_id", "channel", "routing_key", "body")


def route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message to every subscriber bound to its channel, keys and times ignored."""
    routed = R.route_fanout(_messages(spark, data_dir), _bindings(spark, data_dir))
    return routed.select("msg_id", "channel", "subscriber", "routing_key", "body")


def route_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages to subscribers bound with exactly their routing key, times ignored."""
    routed = R.route_direct(_messages(spark, data_dir), _bindings(spark, data_dir))
    return routed.select("msg_id", "channel", "subscriber", "routing_key", "body")


def route_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages to subscribers with a wildcard pattern matching the key, times ignored."""
    routed = R.route_topic(_messages(spark, data_dir, _ROUTING_COLUMNS), _bindings(spark, data_dir),
                           keys=_keys(spark, data_dir))
    return routed.select("msg_id", "channel", "subscriber", "routing_key")


def topic_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each binding pattern with the distinct keys of its channel that it matches."""
    # An id used for several messages counts under each of its keys, so raw rows are counted.
    keys = (read_table(spark, data_dir, "broker_messages").where(F.col("routing_key").isNotNull())
            .groupBy("channel", "routing_key").agg(F.count_distinct("msg_id").alias("messages")))
    matched = R.key_pattern_matches(keys, _bindings(spark, data_dir))
    return matched.select("subscriber", "channel", "binding_key", "routing_key", "messages")


def _deliveries(routed: DataFrame, spark, data_dir) -> DataFrame:
    return R.within_subscription(routed, _spans(spark, data_dir)) \
        .select("msg_id", "subscriber", "ts", "routing_key", "body")


def fanout_deliveries(spark: SparkSession, data_dir: str, channel: str = "logs") -> DataFrame:
    """Fanout delivery of one channel's messages to subscribers bound at publish time."""
    msgs = _channel_log(spark, data_dir, channel)
    return _deliveries(R.route_fanout(msgs, _bindings(spark, data_dir)), spark, data_dir)


def direct_deliveries(spark: SparkSession, data_dir: str, channel: str = "direct_logs") -> DataFrame:
    """Direct delivery of one channel's messages (null keys become 'info') while bound."""
    msgs = _channel_log(spark, data_dir, channel).withColumn(
        "routing_key", F.coalesce("routing_key", F.lit(R.DIRECT_DEFAULT_KEY)))
    return _deliveries(R.route_direct(msgs, _bindings(spark, data_dir)), spark, data_dir)


def topic_deliveries(spark: SparkSession, data_dir: str, channel: str = "topic_logs") -> DataFrame:
    """Topic delivery of one channel's messages (null keys become 'anonymous.info') while bound."""
    default = F.coalesce("routing_key", F.lit(R.TOPIC_DEFAULT_KEY))
    msgs = _channel_log(spark, data_dir, channel).withColumn("routing_key", default)
    keys = _on_channel(_keys(spark, data_dir), channel).withColumn("routing_key", default)
    return _deliveries(R.route_topic(msgs, _bindings(spark, data_dir), keys), spark, data_dir)


def _declared_deliveries(messages: DataFrame, spark, data_dir) -> DataFrame:
    routed = R.route_by_kind(messages, _bindings(spark, data_dir), _exchanges(spark, data_dir),
                             keys=_keys(spark, data_dir))
    return R.within_subscription(routed, _spans(spark, data_dir))


def route_by_exchange_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message routed by its channel's declared kind to subscribers bound at the time."""
    messages = _messages(spark, data_dir, _ROUTING_COLUMNS)
    return _declared_deliveries(messages, spark, data_dir).select("msg_id", "channel", "subscriber")


def subscriber_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct delivered keys per subscriber and channel.

    Messages with one key are counted for each time segment, and only the counts are routed.
    """
    counts = (R.segment_starts(_messages(spark, data_dir, _ROUTING_COLUMNS), _spans(spark, data_dir))
              .groupBy("ts", "channel", "routing_key").agg(F.count(F.lit(1)).alias("messages")))
    typed = R.with_default_keys(R.with_kinds(counts, _exchanges(spark, data_dir))).drop("kind")
    return (_declared_deliveries(typed, spark, data_dir).groupBy("subscriber", "channel")
            .agg(F.sum("messages").alias("deliveries"),
                 F.count_distinct("routing_key").alias("distinct_keys")))


def undelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and topic messages that no binding of their channel matches."""
    return R.undelivered(_messages(spark, data_dir, _ROUTING_COLUMNS), _bindings(spark, data_dir),
                         _exchanges(spark, data_dir),
                         keys=_keys(spark, data_dir)).select("msg_id", "channel", "routing_key")


def subscriber_bound_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages each subscriber's queue was bound for, and its number of spans."""
    return R.bound_message_counts(_messages(spark, data_dir, ["ts"]), _spans(spark, data_dir))


def subscriber_vector_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector messages fanned out to bound subscribers, and each subscriber's extremes."""
    per_message = message_extremes(distinct_vector_messages(read_table(spark, data_dir, "vector_messages")))
    delivered = R.within_subscription(R.route_fanout(per_message, _bindings(spark, data_dir)),
                                      _spans(spark, data_dir))
    return delivered.groupBy("subscriber").agg(
        F.count(F.lit(1)).alias("received"), F.min("smallest").alias("smallest"),
        F.max("biggest").alias("biggest"))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published behind an earlier message: ts older than the newest ts of any
    message with a smaller msg_id.

    behind_us is how far behind, in microseconds. The newest-so-far time is a running
    maximum in msg_id order, computed in range-partitioned buckets (see
    ``tessera.operators.vectors.running_extremes``), so no task sees every message.
    """
    micros = F.unix_micros("ts")
    rows = _messages(spark, data_dir, ["ts", "channel"]).select("msg_id", "channel", "ts", micros.alias("smallest"),
                                            micros.alias("biggest"))
    running = running_extremes(rows, ["msg_id"])
    return (running.where(F.col("biggest") > F.unix_micros("ts"))
            .select("msg_id", "channel", "ts", F.timestamp_micros("biggest").alias("newest_before"),
                    (F.col("biggest") - F.unix_micros("ts")).alias("behind_us")))


def channel_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC hour: messages, distinct routing keys and body bytes published."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    # Bodies are measured in the scan, so they are not shuffled.
    measured = _raw(spark, data_dir).withColumn("body", F.octet_length("body"))
    return (R.distinct_messages(measured).groupBy("channel", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("routing_key").alias("distinct_keys"),
                 F.coalesce(F.sum("body"), F.lit(0)).cast("bigint").alias("body_bytes")))


def critical_log_incidents(spark: SparkSession, data_dir: str, channel: str = "topic_logs",
                           pattern: str = "*.critical", gap_minutes: int = 10) -> DataFrame:
    """Critical log messages that follow each other closely, grouped into incidents per routing key."""
    matching = _channel_log(spark, data_dir, channel).where(
        topic_matches(F.col("routing_key"), pattern_regex(F.lit(pattern))))
    return incidents(matching, "routing_key", gap_minutes * 60_000_000)


def missed_message_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages each subscriber missed while its queue was unbound, and when they can be delivered."""
    missed = missed_messages(R.published_messages(_raw(spark, data_dir)), _bindings(spark, data_dir),
                             _exchanges(spark, data_dir), _spans(spark, data_dir), keys=_keys(spark, data_dir))
    return missed.select("subscriber", "replay_at", "msg_id", "ts", "channel", "routing_key", "body")


def subscription_span_extremes(spark: SparkSession, data_dir: str, channel: str = "vec_in") -> DataFrame:
    """What a vector receiver would have reported for each subscription span, and the messages that set it."""
    messages = _on_channel(read_table(spark, data_dir, "vector_messages"), channel)
    return span_extremes(message_extremes(distinct_vector_messages(messages)), _spans(spark, data_dir))


def task_costs(spark: SparkSession, data_dir: str, channel: str = "task_queue") -> DataFrame:
    """Each queued task with its simulated cost in seconds."""
    return with_costs(_channel_messages(spark, data_dir, channel)).select("msg_id", "body", "cost_seconds")


def task_workload_by_day(spark: SparkSession, data_dir: str, channel: str = "task_queue") -> DataFrame:
    """Tasks and simulated work per UTC day."""
    return workload_by_day(_channel_messages(spark, data_dir, channel))


# Reference SQL (DuckDB) for the message jobs, used by the tests to check the Spark plans.
# Topic patterns are matched with a regular expression built word by word in SQL.
_MESSAGES_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (msg_id) msg_id, ts, channel, routing_key, body
             FROM broker_messages
             ORDER BY msg_id, redelivered, ts, channel, routing_key NULLS FIRST, body NULLS FIRST),
bind AS (SELECT DISTINCT subscriber, channel, binding_key FROM bindings),
pat AS (SELECT subscriber, channel, binding_key,
               CASE WHEN binding_key = '' THEN '' ELSE array_to_string(list_transform(
                 string_split(binding_key, '.'), lambda w:
                   CASE WHEN w = '*' THEN '\.[^.]*' WHEN w = '#' THEN '(\.[^.]*)*'
                        ELSE '\.' || regexp_escape(w) END), '') END AS re
        FROM bind),
spans AS (SELECT * FROM subscriptions WHERE unbound_at IS NULL OR bound_at < unbound_at),
kinds AS (SELECT channel, kind FROM exchanges)
"""

def _on_channel_sql(channel: str) -> str:
    """The message CTEs with the msg_id dedup taken within one channel."""
    return _MESSAGES_SQL.replace("FROM broker_messages\n", f"FROM broker_messages WHERE channel = '{channel}'\n")


def _channel_log_sql(channel: str) -> str:
    """The message CTEs with every published message of one channel."""
    head, tail = _MESSAGES_SQL.split("bind AS", 1)
    return f"""
WITH msg AS (SELECT DISTINCT msg_id, ts, channel, routing_key, body FROM broker_messages WHERE channel = '{channel}'),
bind AS{tail}"""


_SUBJECT = "CASE WHEN {k} = '' THEN '' ELSE '.' || {k} END"
_TOPIC_MATCH = "regexp_full_match(" + _SUBJECT.format(k="m.routing_key") + ", p.re)"
_BOUND = ("EXISTS (SELECT 1 FROM spans s WHERE s.subscriber = d.subscriber AND s.bound_at <= d.ts "
          "AND (s.unbound_at IS NULL OR d.ts < s.unbound_at))")

MESSAGE_DEFAULTS_SQL = _MESSAGES_SQL + """
SELECT m.msg_id, m.channel,
       CASE WHEN m.routing_key IS NOT NULL THEN m.routing_key
            WHEN k.kind = 'direct' THEN 'info' WHEN k.kind = 'topic' THEN 'anonymous.info' END AS routing_key,
       CASE WHEN m.body IS NULL OR m.body = '' THEN 'Hello World!' ELSE m.body END AS body
FROM msg m LEFT JOIN kinds k USING (channel)"""

ROUTE_FANOUT_SQL = _MESSAGES_SQL + """
SELECT m.msg_id, m.channel, b.subscriber, m.routing_key, m.body
FROM msg m JOIN (SELECT DISTINCT channel, subscriber FROM bind) b USING (channel)"""

ROUTE_DIRECT_SQL = _MESSAGES_SQL + """
SELECT DISTINCT m.msg_id, m.channel, b.subscriber, m.routing_key, m.body
FROM msg m JOIN bind b ON b.channel = m.channel AND b.binding_key = m.routing_key"""

ROUTE_TOPIC_SQL = _MESSAGES_SQL + f"""
SELECT DISTINCT m.msg_id, m.channel, p.subscriber, m.routing_key
FROM msg m JOIN pat p ON p.channel = m.channel AND {_TOPIC_MATCH}"""

TOPIC_PATTERN_MATCHES_SQL = _MESSAGES_SQL + f""",
keys AS (SELECT channel, routing_key, count(DISTINCT msg_id)::BIGINT AS messages FROM broker_messages
         WHERE routing_key IS NOT NULL GROUP BY channel, routing_key)
SELECT p.subscriber, p.channel, p.binding_key, m.routing_key, m.messages
FROM keys m JOIN pat p ON p.channel = m.channel AND {_TOPIC_MATCH}"""

CRITICAL_LOG_INCIDENTS_SQL = r"""
WITH log AS (SELECT DISTINCT msg_id, ts, channel, routing_key, body FROM broker_messages
             WHERE channel = 'topic_logs' AND regexp_full_match(routing_key, '[^.]*\.critical')),
     flagged AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 10 MINUTE, true)::INT AS new
                 FROM log WINDOW w AS (PARTITION BY routing_key ORDER BY ts, msg_id, body)),
     runs AS (SELECT *, sum(new) OVER (PARTITION BY routing_key ORDER BY ts, msg_id, body ROWS UNBOUNDED PRECEDING) AS run
              FROM flagged)
SELECT routing_key, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS messages
FROM runs GROUP BY routing_key, run"""

FANOUT_LOG_DELIVERY_SQL = _channel_log_sql('logs') + f""",
d AS (SELECT m.msg_id, b.subscriber, m.ts, m.routing_key, m.body
      FROM msg m JOIN (SELECT DISTINCT channel, subscriber FROM bind) b USING (channel)
      WHERE m.channel = 'logs')
SELECT * FROM d WHERE {_BOUND}"""

DIRECT_LOG_DELIVERY_SQL = _channel_log_sql('direct_logs') + f""",
d AS (SELECT DISTINCT m.msg_id, b.subscriber, m.ts, m.routing_key, m.body
      FROM (SELECT msg_id, ts, channel, coalesce(routing_key, 'info') AS routing_key, body FROM msg) m
      JOIN bind b ON b.channel = m.channel AND b.binding_key = m.routing_key
      WHERE m.channel = 'direct_logs')
SELECT * FROM d WHERE {_BOUND}"""

TOPIC_LOG_DELIVERY_SQL = _channel_log_sql('topic_logs') + f""",
d AS (SELECT DISTINCT m.msg_id, p.subscriber, m.ts, m.routing_key, m.body
      FROM (SELECT msg_id, ts, channel, coalesce(routing_key, 'anonymous.info') AS routing_key, body
            FROM msg) m
      JOIN pat p ON p.channel = m.channel AND {_TOPIC_MATCH}
      WHERE m.channel = 'topic_logs')
SELECT * FROM d WHERE {_BOUND}"""

_DECLARED_SQL = _MESSAGES_SQL + f""",
typed AS (SELECT m.msg_id, m.ts, m.channel, k.kind,
                 CASE WHEN m.routing_key IS NOT NULL THEN m.routing_key
                      WHEN k.kind = 'direct' THEN 'info' WHEN k.kind = 'topic' THEN 'anonymous.info'
                 END AS routing_key
          FROM msg m JOIN kinds k USING (channel)),
routed AS (
  SELECT m.msg_id, m.ts, m.channel, m.routing_key, b.subscriber
  FROM typed m JOIN (SELECT DISTINCT channel, subscriber FROM bind) b USING (channel) WHERE m.kind = 'fanout'
  UNION
  SELECT m.msg_id, m.ts, m.channel, m.routing_key, b.subscriber
  FROM typed m JOIN bind b ON b.channel = m.channel AND b.binding_key = m.routing_key WHERE m.kind = 'direct'
  UNION
  SELECT m.msg_id, m.ts, m.channel, m.routing_key, p.subscriber
  FROM typed m JOIN pat p ON p.channel = m.channel AND {_TOPIC_MATCH} WHERE m.kind = 'topic'),
d AS (SELECT * FROM routed d WHERE {_BOUND})
"""

ROUTE_BY_EXCHANGE_KIND_SQL = _DECLARED_SQL + "SELECT msg_id, channel, subscriber FROM d"

SUBSCRIBER_DELIVERY_COUNTS_SQL = _DECLARED_SQL + """
SELECT subscriber, channel, count(*)::BIGINT AS deliveries, count(DISTINCT routing_key)::BIGINT AS distinct_keys
FROM d GROUP BY subscriber, channel"""

UNDELIVERED_MESSAGES_SQL = _DECLARED_SQL.replace(",\nd AS (SELECT * FROM routed d WHERE", ",\nunused AS (SELECT * FROM routed d WHERE") + """
SELECT t.msg_id, t.channel, t.routing_key FROM typed t
WHERE t.kind IN ('direct', 'topic')
  AND NOT EXISTS (SELECT 1 FROM routed r WHERE r.msg_id = t.msg_id)"""

SUBSCRIBER_BOUND_MESSAGE_COUNTS_SQL = _MESSAGES_SQL + """
SELECT s.subscriber,
       (SELECT count(*) FROM msg m WHERE EXISTS (
           SELECT 1 FROM spans x WHERE x.subscriber = s.subscriber AND x.bound_at <= m.ts
             AND (x.unbound_at IS NULL OR m.ts < x.unbound_at)))::BIGINT AS messages,
       s.spans
FROM (SELECT subscriber, count(*)::BIGINT AS spans FROM subscriptions GROUP BY subscriber) s"""

TASK_COSTS_SQL = _on_channel_sql('task_queue') + """
SELECT msg_id, body, (length(body) - length(replace(body, '.', '')))::BIGINT AS cost_seconds
FROM msg WHERE channel = 'task_queue'"""

TASK_WORKLOAD_BY_DAY_SQL = _on_channel_sql('task_queue') + """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS tasks,
       coalesce(sum(length(body) - length(replace(body, '.', ''))), 0)::BIGINT AS total_cost_seconds,
       max(length(body) - length(replace(body, '.', '')))::BIGINT AS max_cost_seconds
FROM msg WHERE channel = 'task_queue' GROUP BY 1"""

SUBSCRIBER_VECTOR_EXTREMES_SQL = r"""
WITH msg AS (SELECT DISTINCT msg_id, ts, channel, body FROM vector_messages),
dec AS (
  SELECT msg_id, ts, channel,
         CASE WHEN body IS NOT NULL THEN list_transform(string_split(body, ','), lambda x:
           CASE WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0.0::DOUBLE
                WHEN regexp_full_match(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)
                WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('Infinity', '+Infinity')
                  THEN 'inf'::DOUBLE
                WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '-Infinity' THEN '-inf'::DOUBLE
                WHEN trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = 'NaN' THEN 'nan'::DOUBLE
           END) END AS v
  FROM msg),
d AS (SELECT m.msg_id, m.ts, b.subscriber,
             list_min(list_filter(m.v, lambda x: NOT isnan(x))) AS smallest,
             list_max(list_filter(m.v, lambda x: NOT isnan(x))) AS biggest
      FROM dec m JOIN (SELECT DISTINCT channel, subscriber FROM bindings) b USING (channel)),
spans AS (SELECT * FROM subscriptions WHERE unbound_at IS NULL OR bound_at < unbound_at)
SELECT subscriber, count(*)::BIGINT AS received, min(smallest) AS smallest, max(biggest) AS biggest
FROM d WHERE EXISTS (SELECT 1 FROM spans s WHERE s.subscriber = d.subscriber AND s.bound_at <= d.ts
                     AND (s.unbound_at IS NULL OR d.ts < s.unbound_at))
GROUP BY subscriber"""

MESSAGE_LOG_SQL = "SELECT msg_id, ts, channel, routing_key, body, redelivered FROM broker_messages"

QUEUE_CONSUME_SQL = _channel_log_sql('task_queue') + "SELECT msg_id, ts, routing_key, body FROM msg WHERE channel = 'task_queue'"

LATE_MESSAGES_SQL = _MESSAGES_SQL + """,
run AS (SELECT msg_id, channel, ts, max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest
        FROM msg)
SELECT msg_id, channel, ts, newest AS newest_before, (epoch_us(newest) - epoch_us(ts))::BIGINT AS behind_us
FROM run WHERE newest > ts"""

CHANNEL_HOURLY_TRAFFIC_SQL = _MESSAGES_SQL.replace("body NULLS FIRST", "octet_length(encode(body)) NULLS FIRST") + """
SELECT channel, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(*)::BIGINT AS messages,
       count(DISTINCT routing_key)::BIGINT AS distinct_keys, coalesce(sum(octet_length(encode(body))), 0)::BIGINT AS body_bytes
FROM msg GROUP BY channel, date_trunc('hour', ts AT TIME ZONE 'UTC')"""


_SPANS = "(SELECT DISTINCT subscriber, bound_at, unbound_at FROM subscriptions)"

MISSED_MESSAGE_REPLAY_SQL = _MESSAGES_SQL + f""",
log AS (SELECT DISTINCT msg_id, ts, channel, routing_key, body FROM broker_messages),
typed AS (SELECT l.*, k.kind, coalesce(l.routing_key, CASE k.kind WHEN 'direct' THEN 'info' WHEN 'topic' THEN 'anonymous.info' END) AS k
          FROM log l JOIN kinds k USING (channel)),
meant AS (
  SELECT DISTINCT b.subscriber, m.* FROM typed m JOIN bind b ON b.channel = m.channel
  WHERE m.kind = 'fanout' OR (m.kind = 'direct' AND b.binding_key = m.k)
  UNION
  SELECT p.subscriber, m.* FROM typed m JOIN pat p ON p.channel = m.channel
  WHERE m.kind = 'topic' AND regexp_full_match({_SUBJECT.format(k="m.k")}, p.re))
SELECT subscriber, (SELECT min(s.bound_at) FROM subscriptions s WHERE s.subscriber = d.subscriber AND s.bound_at > d.ts) AS replay_at,
       msg_id, ts, channel, routing_key, body
FROM meant d
WHERE NOT {_BOUND}
  AND EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscriber = d.subscriber AND s.bound_at < d.ts)
  AND EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscriber = d.subscriber AND s.bound_at > d.ts)"""

SUBSCRIPTION_SPAN_EXTREMES_SQL = DECODED_SQL + f"""
SELECT s.subscriber, s.bound_at, s.unbound_at, count(e.msg_id)::BIGINT AS received,
       min(e.smallest) AS smallest, arg_min(e.msg_id, (e.smallest, e.ts, e.msg_id)) FILTER (e.smallest IS NOT NULL) AS smallest_id,
       max(e.biggest) AS biggest, arg_min(e.msg_id, (-e.biggest, e.ts, e.msg_id)) FILTER (e.biggest IS NOT NULL) AS biggest_id
FROM {_SPANS} s LEFT JOIN ext e
  ON e.channel = 'vec_in' AND s.bound_at <= e.ts AND (s.unbound_at IS NULL OR e.ts < s.unbound_at)
GROUP BY ALL"""
