"""Web-session jobs: staging, the session summary, its data tests and type-2 history.

``user_session_channel`` says which user and channel a session belongs to;
``session_timestamp`` gives session times, appended by daily loads stamped with
``loaded_at``. The summary joins them on the exact session id text.

Counting jobs never materialize the join: each side is first reduced to a count
per session (map-side partial aggregation) and only the counts are joined, so a
session repeated many times on both sides costs two numbers, not their product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import history as H
from tidewater.operators import quality as Q
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.tables import SESSION_TIMESTAMP, USER_SESSION_CHANNEL, read_table

SUMMARY_COLUMNS = ["userId", "sessionId", "channel", "ts"]


# ----------------------------------------------------------------------------- staging and summary
def clean_channels(usc: DataFrame) -> DataFrame:
    return usc.where(F.col("sessionId").isNotNull()).select("userId", "sessionId", "channel")


def clean_times(st: DataFrame) -> DataFrame:
    return st.where(F.col("sessionId").isNotNull()).select("sessionId", "ts")


def clean_session_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel rows that have a session id; nothing is trimmed, repeats stay."""
    return clean_channels(read_table(spark, data_dir, USER_SESSION_CHANNEL))


CLEAN_SESSION_CHANNELS_SQL = """
SELECT userId, sessionId, channel FROM user_session_channel WHERE sessionId IS NOT NULL
"""


def clean_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session time rows that have a session id; NULL ts is kept."""
    return clean_times(read_table(spark, data_dir, SESSION_TIMESTAMP))


CLEAN_SESSION_TIMES_SQL = """
SELECT sessionId, ts FROM session_timestamp WHERE sessionId IS NOT NULL
"""


def summarize(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Inner join on the exact session id; repeats on both sides multiply."""
    return clean_channels(channels).join(clean_times(times), "sessionId", "inner").select(*SUMMARY_COLUMNS)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session channels joined to session times on session id."""
    return summarize(read_table(spark, data_dir, USER_SESSION_CHANNEL), read_table(spark, data_dir, SESSION_TIMESTAMP))


SESSION_SUMMARY_SQL = """
SELECT c.userId, c.sessionId, c.channel, t.ts
FROM user_session_channel c JOIN session_timestamp t ON c.sessionId = t.sessionId
"""


def summary_counts(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Summary rows per session id, computed from per-side counts (no join blow-up)."""
    a = clean_channels(channels).groupBy("sessionId").agg(F.count(F.lit(1)).alias("_a"))
    b = clean_times(times).groupBy("sessionId").agg(F.count(F.lit(1)).alias("_b"))
    return a.join(b, "sessionId").select("sessionId", (F.col("_a") * F.col("_b")).alias("n_rows"))


def check_session_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids with more than one summary row, and their row count."""
    counts = summary_counts(read_table(spark, data_dir, USER_SESSION_CHANNEL),
                            read_table(spark, data_dir, SESSION_TIMESTAMP))
    return counts.where(F.col("n_rows") > 1)


CHECK_SESSION_UNIQUE_SQL = f"""
SELECT sessionId, count(*) AS n_rows FROM ({SESSION_SUMMARY_SQL}) GROUP BY ALL HAVING count(*) > 1
"""


def summary_tests_from_counts(counts: DataFrame) -> DataFrame:
    """The summary's two tests on session id: unique (NULL ignored) and not NULL."""
    agg = counts.agg(
        F.count_if(F.col("sessionId").isNotNull() & (F.col("n_rows") > 1)).alias("_dups"),
        F.coalesce(F.sum(F.when(F.col("sessionId").isNull(), F.col("n_rows"))), F.lit(0)).alias("_nulls"),
    )
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("unique").alias("test_name"), F.col("_dups").alias("failures")),
        F.struct(F.lit("not_null").alias("test_name"), F.col("_nulls").alias("failures")),
    )).alias("t")).select("t.*")
    return rows.select("test_name", F.lit("sessionId").alias("column_list"),
                       F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))


def session_quality_gate(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Report of the summary's two tests: session id unique and not NULL.

    With a warehouse, the report is stored there as ``session_summary_tests``, and a failed test
    then raises ``QualityGateFailed``. Without one, the report is only returned.
    """
    counts = summary_counts(read_table(spark, data_dir, USER_SESSION_CHANNEL),
                            read_table(spark, data_dir, SESSION_TIMESTAMP))
    report = summary_tests_from_counts(counts)
    return warehouse.gate("session_summary_tests", report) if warehouse else report


SESSION_QUALITY_GATE_SQL = f"""
SELECT 'unique' AS test_name, 'sessionId' AS column_list, count(*)::BIGINT AS failures, count(*) = 0 AS passed
FROM ({CHECK_SESSION_UNIQUE_SQL})
UNION ALL
SELECT 'not_null', 'sessionId', count(*)::BIGINT, count(*) = 0 FROM ({SESSION_SUMMARY_SQL}) WHERE sessionId IS NULL
"""


def check_channel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions attributed to two or more channels after trimming spaces and lower-casing."""
    usc = read_table(spark, data_dir, USER_SESSION_CHANNEL)
    norm = usc.where(F.col("sessionId").isNotNull() & F.col("channel").isNotNull()) \
        .select("sessionId", F.lower(F.trim(F.col("channel"))).alias("channel"))
    pairs = norm.distinct()
    per = pairs.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("n_channels"),
        F.sort_array(F.collect_list("channel")).alias("channels"),
    )
    return per.where(F.col("n_channels") >= 2)


CHECK_CHANNEL_CONFLICTS_SQL = """
SELECT sessionId, count(DISTINCT ch) AS n_channels, list_sort(list(DISTINCT ch)) AS channels
FROM (SELECT sessionId, lower(trim(channel, ' ')) AS ch FROM user_session_channel
      WHERE sessionId IS NOT NULL AND channel IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT ch) >= 2
"""


# ----------------------------------------------------------------------------- type-2 history
def session_run_sources(channels: DataFrame, times: DataFrame) -> H.RunSources:
    """Per (session, load run): the single source row, or a skip.

    A run's source pairs the session's distinct channel rows with its distinct
    timestamp rows of that run. It is usable only when that gives exactly one
    row with a non-NULL ts. Both sides are reduced by aggregation before the
    join, so no pair is ever materialized.
    """
    pair = F.struct("userId", "channel")
    ch = clean_channels(channels).groupBy("sessionId").agg(
        F.max(pair).alias("_chi"), F.min(pair).alias("_clo"))
    one_ts = F.struct("ts")
    tm = times.where(F.col("sessionId").isNotNull()).groupBy("sessionId", "loaded_at").agg(
        F.max(one_ts).alias("_thi"), F.min(one_ts).alias("_tlo"))
    joined = tm.join(ch, "sessionId")
    single = F.col("_chi").eqNullSafe(F.col("_clo")) & F.col("_thi").eqNullSafe(F.col("_tlo"))
    usable = single & F.col("_thi.ts").isNotNull()
    rows = joined.where(usable).select(
        F.col("_chi.userId").alias("userId"), "sessionId", F.col("_chi.channel").alias("channel"),
        F.col("_thi.ts").alias("ts"), "loaded_at")
    skipped = joined.where(~usable).select(
        "sessionId", "loaded_at",
        F.when(~single, F.lit("conflicting_rows")).otherwise(F.lit("null_ts")).alias("reason"))
    return H.RunSources(rows, skipped)


def session_versions(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Type-2 history of sessions under the timestamp strategy, over every load run."""
    src = session_run_sources(channels, times).rows
    versions = H.timestamp_versions(src, ["sessionId"], "loaded_at", "ts")
    return versions.select(*SUMMARY_COLUMNS, "valid_from", "valid_to")


def session_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of sessions: a new version whenever a session's ts advances."""
    return session_versions(read_table(spark, data_dir, USER_SESSION_CHANNEL),
                            read_table(spark, data_dir, SESSION_TIMESTAMP))


def skipped_session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session, run) pairs left out of the history, with the reason."""
    return session_run_sources(read_table(spark, data_dir, USER_SESSION_CHANNEL),
                               read_table(spark, data_dir, SESSION_TIMESTAMP)).skipped


SESSION_RUN_SOURCES_SQL = """
WITH ch AS (SELECT DISTINCT userId, sessionId, channel FROM user_session_channel WHERE sessionId IS NOT NULL),
tsd AS (SELECT DISTINCT sessionId, ts, loaded_at FROM session_timestamp WHERE sessionId IS NOT NULL),
src AS (SELECT ch.userId, tsd.sessionId, ch.channel, tsd.ts, tsd.loaded_at FROM ch JOIN tsd USING (sessionId))
SELECT * FROM src QUALIFY count(*) OVER (PARTITION BY sessionId, loaded_at) = 1 AND ts IS NOT NULL
"""

SESSION_SNAPSHOT_SQL = f"""
WITH ok AS ({SESSION_RUN_SOURCES_SQL}),
marked AS (
  SELECT *, max(ts) OVER (PARTITION BY sessionId ORDER BY loaded_at
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ok
),
acc AS (SELECT * FROM marked WHERE seen IS NULL OR ts > seen)
SELECT userId, sessionId, channel, ts, ts AS valid_from,
       lead(ts) OVER (PARTITION BY sessionId ORDER BY loaded_at) AS valid_to
FROM acc
"""


def sessions_as_of(spark: SparkSession, data_dir: str, t: str = "2025-11-01 00:00:00") -> DataFrame:
    """The session history as it stood at moment ``t``."""
    return H.as_of(session_snapshot(spark, data_dir), t).select(*SUMMARY_COLUMNS)


SESSIONS_AS_OF_SQL = f"""
SELECT userId, sessionId, channel, ts FROM ({SESSION_SNAPSHOT_SQL})
WHERE valid_from <= TIMESTAMP '2025-11-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-11-01 00:00:00')
"""


def detect_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session of the newest load new, changed (later ts) or ignored."""
    times = read_table(spark, data_dir, SESSION_TIMESTAMP)
    src = session_run_sources(read_table(spark, data_dir, USER_SESSION_CHANNEL), times).rows
    return H.timestamp_changes(src, ["sessionId"], "loaded_at", "ts", last=H.last_run(times, "loaded_at"))


DETECT_SESSION_CHANGES_SQL = f"""
WITH ok AS ({SESSION_RUN_SOURCES_SQL}),
l AS (SELECT max(loaded_at) AS last_run FROM session_timestamp),
cur AS (SELECT ok.* FROM ok, l WHERE loaded_at = l.last_run),
prev AS (SELECT sessionId, max(ts) AS open_ts FROM ok, l WHERE loaded_at < l.last_run GROUP BY ALL)
SELECT c.sessionId, CASE WHEN p.sessionId IS NULL THEN 'new' WHEN c.ts > p.open_ts THEN 'changed'
                         ELSE 'ignored' END AS change
FROM cur c LEFT JOIN prev p USING (sessionId)
"""


# ----------------------------------------------------------------------------- retention
def channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users by first channel, first week and weeks since.

    A session's time is its latest one over all loads. Users are first reduced to their first session and
    the weeks in which they were active, so one with very many sessions is a single row from then on.
    """
    times = read_table(spark, data_dir, SESSION_TIMESTAMP).groupBy("sessionId").agg(F.max("ts").alias("ts")).where(F.col("ts").isNotNull())
    channels = read_table(spark, data_dir, USER_SESSION_CHANNEL).where(F.col("userId").isNotNull())
    channel = F.lower(F.trim("channel"))
    week = F.to_date(F.date_trunc("week", "ts"))
    users = channels.join(times, "sessionId").groupBy("userId").agg(
        F.min(F.struct("ts", channel.isNull().alias("unknown"), channel.alias("channel"))).alias("first"), F.collect_set(week).alias("weeks"))
    first_week = F.to_date(F.date_trunc("week", "first.ts"))
    active = users.select(first_week.alias("first_week"), F.col("first.channel").alias("first_channel"), F.explode("weeks").alias("week"))
    since = (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_since")
    counts = active.groupBy("first_week", "first_channel", since).agg(F.count("*").alias("n_users"))
    # all users of a cohort are active in its first week
    cohort = Window.partitionBy("first_week", "first_channel").orderBy("weeks_since")
    return counts.withColumn("cohort_size", F.first("n_users").over(cohort))


CHANNEL_RETENTION_SQL = """
WITH t AS (SELECT sessionId, max(ts) AS ts FROM session_timestamp WHERE sessionId IS NOT NULL GROUP BY 1 HAVING max(ts) IS NOT NULL),
s AS (SELECT userId, lower(trim(channel, ' ')) AS channel, ts FROM user_session_channel JOIN t USING (sessionId) WHERE userId IS NOT NULL),
f AS (SELECT userId, channel AS first_channel, CAST(date_trunc('week', ts) AS DATE) AS first_week FROM s
      QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts, channel NULLS LAST) = 1),
a AS (SELECT DISTINCT userId, CAST(date_trunc('week', ts) AS DATE) AS week FROM s),
c AS (SELECT first_week, first_channel, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT f.first_week, f.first_channel, CAST((week - f.first_week) // 7 AS INTEGER) AS weeks_since, count(*) AS n_users, any_value(cohort_size) AS cohort_size
FROM a JOIN f USING (userId) JOIN c ON c.first_week = f.first_week AND c.first_channel IS NOT DISTINCT FROM f.first_channel
GROUP BY 1, 2, 3
"""


# ----------------------------------------------------------------------------- the mart build
def build_session_mart(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Stage, join, test and snapshot the session summary; returns the summary table.

    Both staging tables drop rows without a session id. The summary table is
    replaced, then tested (session id unique and not NULL); the report is kept
    as ``session_summary_tests``. Only when both tests pass is the summary merged
    into its type-2 snapshot on ``ts``.
    """
    wh = warehouse or Warehouse.fresh(spark, "build_session_mart")
    wh.replace("stg_user_session_channel", clean_channels(read_table(spark, data_dir, USER_SESSION_CHANNEL)),
               skip_empty=False)
    wh.replace("stg_session_timestamp", clean_times(read_table(spark, data_dir, SESSION_TIMESTAMP)),
               skip_empty=False)
    channels, times = wh.read("stg_user_session_channel"), wh.read("stg_session_timestamp")
    wh.replace("session_summary", summarize(channels, times), skip_empty=False)
    summary = wh.read("session_summary")
    report = Q.stack([Q.unique_test(summary, "sessionId"), Q.not_null_tests(summary, ["sessionId"])])
    wh.replace("session_summary_tests", report, skip_empty=False)
    if all(r["passed"] for r in wh.read("session_summary_tests").collect()):
        snapshot = "snapshot_session_summary"
        stored = wh.read(snapshot) if wh.exists(snapshot) else None
        wh.replace(snapshot, H.merge_timestamp_run(stored, summary, ["sessionId"], "ts"), skip_empty=False)
    return summary


# ----------------------------------------------------------------------------- channel report
def weekly_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions and users per channel and week, which starts on Monday.

    A session belongs to the week of its latest time; case and outer spaces of a channel don't matter.
    """
    times = read_table(spark, data_dir, SESSION_TIMESTAMP).where(F.col("ts").isNotNull())
    latest = times.groupBy("sessionId").agg(F.max("ts").alias("ts"))
    channels = read_table(spark, data_dir, USER_SESSION_CHANNEL).select(
        "userId", "sessionId", F.lower(F.trim("channel")).alias("channel"))
    week = F.trunc(F.to_date("ts"), "week")
    return channels.join(latest, "sessionId").groupBy(week.alias("week_start"), "channel").agg(
        F.count_distinct("sessionId").alias("n_sessions"), F.count_distinct("userId").alias("n_users"))


WEEKLY_CHANNEL_REPORT_SQL = """
WITH latest AS (SELECT sessionId, max(ts) AS ts FROM session_timestamp WHERE ts IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('week', l.ts) AS DATE) AS week_start, lower(trim(c.channel)) AS channel,
       count(DISTINCT c.sessionId) AS n_sessions, count(DISTINCT c.userId) AS n_users
FROM user_session_channel c JOIN latest l ON c.sessionId = l.sessionId GROUP BY 1, 2
"""
