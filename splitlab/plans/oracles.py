"""DuckDB SQL stating what some queries return, used to cross-check the Spark jobs.

Each constant is one SELECT over the operational tables registered as views under their names. The SQL
is written from the same definitions as the jobs, independently of the DataFrame code.
"""

# Shared fragments -----------------------------------------------------------------------------------------
ETYPE = "lower(trim(event_type))"
UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"
UTC_HOUR = "hour(timezone('UTC', {c}))"
VALID = "(assignment_at IS NULL OR \"timestamp\" >= assignment_at)"
POST = "(\"timestamp\" >= assignment_at)"


def _num(key: str, integral: bool = False) -> str:
    types = "('UBIGINT','BIGINT')" if integral else "('UBIGINT','BIGINT','DOUBLE')"
    target = "BIGINT" if integral else "DOUBLE"
    return (f"COALESCE(CASE WHEN json_valid(properties) AND json_type(properties, '$.{key}') IN {types} "
            f"THEN TRY_CAST(json_extract_string(properties, '$.{key}') AS {target}) END, 0)")


def _num_or_null(key: str) -> str:
    return (f"CASE WHEN json_valid(properties) AND json_type(properties, '$.{key}') IN ('UBIGINT','BIGINT','DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(properties, '$.{key}') AS DOUBLE) END")


EVENTS_TYPED = f"""
  SELECT *, {ETYPE} AS etype, {UTC_DATE.format(c='"timestamp"')} AS event_date,
         {UTC_HOUR.format(c='"timestamp"')} AS event_hour,
         {_num('value')} AS value_n, {_num('score', True)} AS score_n, {_num('duration', True)} AS duration_n,
         {_num('session_duration', True)} AS sd_n
  FROM exp_events
"""

EXPERIMENT_METRICS_SQL = f"""
WITH ev AS (
  SELECT variant_id, user_id, {ETYPE} = 'conversion' AS conv, {_num_or_null('value')} AS v
  FROM exp_events WHERE variant_id IS NOT NULL AND {POST}
), agg AS (
  SELECT variant_id, count(DISTINCT user_id) AS uu, count(*) AS n,
         count(DISTINCT CASE WHEN conv THEN user_id END) AS cc, avg(v) AS avg_value
  FROM ev GROUP BY variant_id
)
SELECT v.experiment_id, v.id AS variant_id, v.key AS variant_key,
       CAST(COALESCE(uu, 0) AS BIGINT) AS unique_users, CAST(COALESCE(n, 0) AS BIGINT) AS total_events,
       CAST(COALESCE(cc, 0) AS BIGINT) AS conversion_count,
       CASE WHEN COALESCE(uu, 0) > 0 THEN round(100.0 * cc / uu, 2) ELSE 0.0 END AS conversion_rate,
       avg_value
FROM variants v LEFT JOIN agg ON agg.variant_id = v.id
"""

VARIANT_PERFORMANCE_SQL = f"""
WITH ev AS (SELECT e.*, v.key AS variant_key FROM ({EVENTS_TYPED}) e LEFT JOIN variants v ON v.id = e.variant_id)
SELECT experiment_id, variant_key, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE etype = 'exposure') AS BIGINT) AS exposures,
       CAST(count(*) FILTER (WHERE etype = 'conversion') AS BIGINT) AS conversions,
       round(100.0 * count(*) FILTER (WHERE etype = 'conversion') / count(*), 2) AS conversion_rate,
       sum(value_n) AS total_revenue,
       avg(score_n) FILTER (WHERE etype = 'conversion') AS avg_score_converters
FROM ev GROUP BY experiment_id, variant_key
"""

VARIANT_EVENT_COUNTS_SQL = """
SELECT e.experiment_id, v.key AS variant_key, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT e.user_id) AS BIGINT) AS users
FROM exp_events e LEFT JOIN variants v ON v.id = e.variant_id GROUP BY 1, 2
"""

EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT {ETYPE} AS event_type, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM exp_events GROUP BY 1
"""

DAILY_EVENT_TRENDS_SQL = f"""
SELECT {UTC_DATE.format(c='"timestamp"')} AS event_date, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) FILTER (WHERE {ETYPE} = 'conversion') AS BIGINT) AS conversions
FROM exp_events GROUP BY 1
"""

HOURLY_BREAKDOWN_SQL = f"""
SELECT experiment_id, {UTC_DATE.format(c='"timestamp"')} AS event_date,
       CAST({UTC_HOUR.format(c='"timestamp"')} AS INTEGER) AS event_hour, {ETYPE} AS event_type,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM exp_events GROUP BY 1, 2, 3, 4
"""

EVENT_TYPE_STATS_SQL = f"""
SELECT experiment_id, 'conversion' AS event_type, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM exp_events WHERE {POST} AND {ETYPE} = 'conversion' GROUP BY experiment_id
"""

DAILY_SCORE_STATS_SQL = f"""
SELECT experiment_id, variant_id, event_date, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users, CAST(sum(score_n) AS BIGINT) AS total_score,
       avg(score_n) AS avg_score, avg(CASE WHEN etype = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate,
       avg(sd_n) AS avg_session_duration
FROM ({EVENTS_TYPED}) GROUP BY 1, 2, 3
"""

DAILY_STATS_SQL = f"""
SELECT experiment_id, variant_id, event_date, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE etype = 'exposure') AS BIGINT) AS exposures,
       CAST(count(*) FILTER (WHERE etype = 'conversion') AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE etype = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE etype = 'page_view') AS BIGINT) AS pageviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS unique_sessions,
       COALESCE(count(*) FILTER (WHERE etype = 'conversion') * 1.0
                / NULLIF(count(*) FILTER (WHERE etype = 'exposure'), 0), 0) AS conversion_rate,
       COALESCE(count(*) FILTER (WHERE etype = 'click') * 1.0
                / NULLIF(count(*) FILTER (WHERE etype = 'page_view'), 0), 0) AS click_through_rate,
       sum(value_n) AS total_value,
       sum(value_n) / NULLIF(count(DISTINCT user_id), 0) AS avg_value_per_user,
       COALESCE(sum(value_n) / NULLIF(count(*) FILTER (WHERE etype = 'conversion'), 0), 0) AS avg_value_per_conversion,
       avg(sd_n) AS avg_session_duration,
       count(*) * 1.0 / NULLIF(count(DISTINCT user_id), 0) AS avg_events_per_user,
       avg(CASE WHEN duration_n <= 5000 THEN 1.0 ELSE 0.0 END) AS bounce_rate
FROM ({EVENTS_TYPED}) WHERE {VALID} GROUP BY 1, 2, 3
"""

HOURLY_STATS_SQL = f"""
SELECT experiment_id, variant_id, event_date, CAST(event_hour AS INTEGER) AS event_hour,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE etype = 'exposure') AS BIGINT) AS exposures,
       CAST(count(*) FILTER (WHERE etype = 'conversion') AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE etype = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE etype = 'page_view') AS BIGINT) AS pageviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS unique_sessions,
       sum(value_n) AS total_value, avg(value_n) AS avg_value,
       CAST(sum(score_n) AS BIGINT) AS total_score, avg(score_n) AS avg_score,
       avg(sd_n) AS avg_session_duration,
       avg(CASE WHEN duration_n <= 5000 THEN 1.0 ELSE 0.0 END) AS bounce_rate
FROM ({EVENTS_TYPED}) WHERE {VALID} GROUP BY 1, 2, 3, 4
"""

HOURLY_TYPE_METRICS_SQL = f"""
SELECT experiment_id, variant_id, etype AS event_type, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
       CAST(count(*) AS BIGINT) AS event_count, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) FILTER (WHERE {VALID}) AS BIGINT) AS valid_events, avg(value_n) AS avg_value
FROM ({EVENTS_TYPED}) GROUP BY 1, 2, 3, 4
"""

DAILY_TYPE_QUANTILES_SQL = f"""
SELECT experiment_id, variant_id, etype AS event_type, event_date AS day, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users, avg(value_n) AS avg_value,
       quantile_cont(value_n, 0.5) AS median_value, quantile_cont(value_n, 0.95) AS p95_value,
       quantile_cont(value_n, 0.99) AS p99_value
FROM ({EVENTS_TYPED}) WHERE {VALID} GROUP BY 1, 2, 3, 4
"""

USER_EXPERIMENT_STATS_SQL = f"""
SELECT experiment_id, variant_id, user_id, timezone('UTC', min("timestamp")) AS first_event,
       timezone('UTC', min("timestamp") FILTER (WHERE etype = 'exposure')) AS first_exposure,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE etype = 'conversion') AS BIGINT) AS total_conversions,
       CAST(count(*) FILTER (WHERE etype = 'click') AS BIGINT) AS total_clicks,
       CAST(count(*) FILTER (WHERE etype = 'page_view') AS BIGINT) AS total_pageviews,
       CAST(count(DISTINCT session_id) AS BIGINT) AS session_count,
       CAST(sum(sd_n) AS BIGINT) AS total_session_duration,
       CAST(count(DISTINCT event_date) AS BIGINT) AS days_active, sum(value_n) AS total_value,
       sum(value_n) / count(*) AS avg_event_value,
       count(*) FILTER (WHERE etype = 'conversion') > 0 AS has_converted,
       max(event_date) >= DATE '2025-03-25' AS is_active
FROM ({EVENTS_TYPED}) WHERE {VALID} GROUP BY 1, 2, 3
"""

USER_JOURNEY_ANALYSIS_SQL = f"""
WITH u AS ({USER_EXPERIMENT_STATS_SQL})
SELECT experiment_id, variant_id, CAST(count(*) AS BIGINT) AS total_assigned_users,
       CAST(count(first_exposure) AS BIGINT) AS exposed_users,
       CAST(count(*) FILTER (WHERE has_converted) AS BIGINT) AS converted_users,
       count(first_exposure) * 1.0 / count(*) AS exposure_rate,
       count(*) FILTER (WHERE has_converted) * 1.0 / NULLIF(count(first_exposure), 0) AS conversion_rate,
       avg(total_events) AS avg_events_per_user, avg(session_count) AS avg_sessions_per_user,
       avg(total_session_duration) AS avg_total_session_duration, avg(days_active) AS avg_days_active,
       avg(total_value) AS avg_total_value, avg(total_value) FILTER (WHERE has_converted) AS avg_value_per_converter
FROM u GROUP BY 1, 2
"""

ASSIGN_VARIANTS_MD5_SQL = """
WITH pairs AS (
  SELECT DISTINCT e.experiment_id, e.user_id FROM exp_events e
  WHERE e.user_id IN (SELECT user_id FROM app_users)
), ranges AS (
  SELECT experiment_id, id, key,
         sum(allocation_pct * 100) OVER (PARTITION BY experiment_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS upper,
         row_number() OVER (PARTITION BY experiment_id ORDER BY id DESC) AS from_last
  FROM variants
), b AS (
  SELECT p.experiment_id, p.user_id,
         CAST(('0x' || substr(md5(p.user_id || ':' || x.seed), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
  FROM pairs p JOIN experiments x ON x.id = p.experiment_id
  WHERE x.status = 'ACTIVE' AND EXISTS (SELECT 1 FROM variants v WHERE v.experiment_id = x.id)
)
SELECT b.experiment_id, b.user_id, b.bucket,
       COALESCE((SELECT min_by(r.id, r.id) FROM ranges r WHERE r.experiment_id = b.experiment_id AND r.upper > b.bucket),
                (SELECT r.id FROM ranges r WHERE r.experiment_id = b.experiment_id AND r.from_last = 1)) AS variant_id,
       (SELECT key FROM variants v WHERE v.id = COALESCE(
          (SELECT min_by(r.id, r.id) FROM ranges r WHERE r.experiment_id = b.experiment_id AND r.upper > b.bucket),
          (SELECT r.id FROM ranges r WHERE r.experiment_id = b.experiment_id AND r.from_last = 1))) AS variant_key,
       'hash' AS source
FROM b
"""

ATTACH_ASSIGNMENT_SQL = """
SELECT e.id, e.experiment_id, e.user_id, a.variant_id, v.key AS variant_key,
       timezone('UTC', a.assigned_at) AS assigned_at,
       CASE WHEN a.id IS NULL THEN 'NO_ASSIGNMENT' ELSE 'SUCCESS' END AS status,
       COALESCE(a.id IS NOT NULL AND e."timestamp" >= a.assigned_at, false) AS is_valid
FROM exp_events e
LEFT JOIN assignments a ON a.experiment_id = e.experiment_id AND a.user_id = e.user_id
LEFT JOIN variants v ON v.id = a.variant_id
"""

ENROLL_ON_EXPOSURE_SQL = f"""
WITH fx AS (
  SELECT a.id, min(e."timestamp") AS first_exposure
  FROM assignments a JOIN exp_events e ON e.experiment_id = a.experiment_id AND e.user_id = a.user_id
  WHERE {ETYPE.replace('event_type', 'e.event_type')} = 'exposure' AND e."timestamp" >= a.assigned_at
  GROUP BY a.id
)
SELECT a.id, a.experiment_id, a.user_id, timezone('UTC', COALESCE(a.enrolled_at, fx.first_exposure)) AS enrolled_at,
       a.enrolled_at IS NULL AND fx.first_exposure IS NOT NULL AS newly_enrolled
FROM assignments a LEFT JOIN fx ON fx.id = a.id
"""

ASSIGNMENT_DISTRIBUTION_SQL = """
WITH pv AS (SELECT variant_id, count(*) AS n FROM assignments GROUP BY 1),
     pe AS (SELECT experiment_id, count(*) AS n FROM assignments GROUP BY 1)
SELECT v.experiment_id, v.id AS variant_id, CAST(COALESCE(pv.n, 0) AS BIGINT) AS assigned,
       COALESCE(100.0 * COALESCE(pv.n, 0) / pe.n, 0) AS share_pct, v.allocation_pct,
       COALESCE(100.0 * COALESCE(pv.n, 0) / pe.n, 0) - v.allocation_pct AS deviation_pts,
       abs(COALESCE(100.0 * COALESCE(pv.n, 0) / pe.n, 0) - v.allocation_pct) <= 5 AS within_tolerance
FROM variants v LEFT JOIN pv ON pv.variant_id = v.id LEFT JOIN pe ON pe.experiment_id = v.experiment_id
"""

ASSIGNMENTS_ENRICHED_SQL = """
SELECT a.id, a.experiment_id, x.key AS experiment_key, x.name AS experiment_name, a.user_id, a.variant_id,
       v.key AS variant_key, v.name AS variant_name, a.source, timezone('UTC', a.assigned_at) AS assigned_at,
       timezone('UTC', a.enrolled_at) AS enrolled_at
FROM assignments a LEFT JOIN experiments x ON x.id = a.experiment_id LEFT JOIN variants v ON v.id = a.variant_id
"""

DASHBOARD_OVERVIEW_SQL = f"""
WITH ev AS (SELECT *, {UTC_DATE.format(c='"timestamp"')} AS event_date FROM exp_events
            WHERE {UTC_DATE.format(c='"timestamp"')} >= DATE '2025-03-02'),
agg AS (SELECT experiment_id, variant_id, event_date, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
               avg(CASE WHEN {ETYPE} = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate
        FROM ev GROUP BY 1, 2, 3)
SELECT agg.experiment_id, agg.variant_id, agg.event_date, x.name AS experiment_name, x.status AS experiment_status,
       v.name AS variant_name, v.is_control, v.allocation_pct, CAST(total_events AS BIGINT) AS total_events,
       CAST(unique_users AS BIGINT) AS unique_users, conversion_rate
FROM agg LEFT JOIN experiments x ON x.id = agg.experiment_id LEFT JOIN variants v ON v.id = agg.variant_id
"""

REALTIME_METRICS_SQL = f"""
WITH agg AS (SELECT experiment_id, variant_id, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
                    avg(CASE WHEN {ETYPE} = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate
             FROM exp_events WHERE {UTC_DATE.format(c='"timestamp"')} = DATE '2025-03-31' GROUP BY 1, 2)
SELECT agg.experiment_id, agg.variant_id, x.name AS experiment_name, v.name AS variant_name, v.is_control,
       CAST(total_events AS BIGINT) AS total_events, CAST(unique_users AS BIGINT) AS unique_users, conversion_rate
FROM agg LEFT JOIN experiments x ON x.id = agg.experiment_id LEFT JOIN variants v ON v.id = agg.variant_id
"""

TOP_EXPERIMENTS_SQL = f"""
WITH agg AS (SELECT experiment_id, count(*) AS total_events, count(DISTINCT user_id) AS total_users,
                    avg(CASE WHEN etype = 'conversion' THEN 1.0 ELSE 0.0 END) AS avg_conversion_rate,
                    avg(score_n) AS avg_score
             FROM ({EVENTS_TYPED}) WHERE event_date >= DATE '2025-03-02' GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_events DESC, experiment_id) AS rank FROM agg)
SELECT r.experiment_id, x.name AS experiment_name, x.status AS experiment_status,
       CAST(total_events AS BIGINT) AS total_events, CAST(total_users AS BIGINT) AS total_users,
       avg_conversion_rate, avg_score, CAST(rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN experiments x ON x.id = r.experiment_id WHERE rank <= 10
"""

EXPERIMENT_HEALTH_SQL = f"""
WITH ev AS (SELECT *, {UTC_DATE.format(c='"timestamp"')} AS d FROM exp_events
            WHERE {UTC_DATE.format(c='"timestamp"')} >= DATE '2025-03-02')
SELECT ev.experiment_id, x.name AS experiment_name, x.status AS experiment_status,
       CAST(count(DISTINCT variant_id) AS BIGINT) AS variant_count, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS total_users, min(d) AS first_event_date, max(d) AS last_event_date,
       CAST(count(DISTINCT d) AS BIGINT) AS active_days
FROM ev LEFT JOIN experiments x ON x.id = ev.experiment_id GROUP BY 1, 2, 3
"""

EXPERIMENT_STATS_SQL = """
WITH a AS (SELECT experiment_id, count(*) AS n, count(enrolled_at) AS enrolled FROM assignments GROUP BY 1),
     e AS (SELECT experiment_id, count(*) AS n FROM exp_events GROUP BY 1)
SELECT x.id AS experiment_id, x.status, CAST(COALESCE(a.n, 0) AS BIGINT) AS total_users,
       CAST(COALESCE(a.enrolled, 0) AS BIGINT) AS enrolled_users, CAST(COALESCE(e.n, 0) AS BIGINT) AS total_events,
       CASE WHEN COALESCE(a.n, 0) > 0 THEN round(COALESCE(e.n, 0) * 1.0 / a.n, 2) ELSE 0 END AS avg_events_per_user,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(x.starts_at)) / 86400000000.0) AS BIGINT)
         AS days_running,
       CASE WHEN COALESCE(a.n, 0) > 0 THEN round(100.0 * a.enrolled / a.n, 2) ELSE 0 END AS enrollment_rate
FROM experiments x LEFT JOIN a ON a.experiment_id = x.id LEFT JOIN e ON e.experiment_id = x.id
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT experiment_id, user_id, {UTC_DATE.format(c='assigned_at')} AS cohort_date FROM assignments),
     s AS (SELECT experiment_id, cohort_date, count(*) AS cohort_size FROM c GROUP BY 1, 2),
     act AS (SELECT DISTINCT experiment_id, user_id, {UTC_DATE.format(c='"timestamp"')} AS d FROM exp_events),
     j AS (SELECT c.experiment_id, c.cohort_date, c.user_id, CAST(act.d - c.cohort_date AS INTEGER) AS day_offset
           FROM c JOIN act ON act.experiment_id = c.experiment_id AND act.user_id = c.user_id
           WHERE act.d >= c.cohort_date)
SELECT j.experiment_id, j.cohort_date, j.day_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT j.user_id) AS BIGINT) AS active_users,
       round(100.0 * count(DISTINCT j.user_id) / s.cohort_size, 2) AS retention_pct
FROM j JOIN s ON s.experiment_id = j.experiment_id AND s.cohort_date = j.cohort_date GROUP BY 1, 2, 3, 4, s.cohort_size
"""

PLATFORM_SUMMARY_SQL = """
SELECT CAST((SELECT count(*) FROM experiments) AS BIGINT) AS total_experiments,
       CAST((SELECT count(*) FROM experiments WHERE status = 'ACTIVE') AS BIGINT) AS active_experiments,
       CAST((SELECT count(*) FROM variants) AS BIGINT) AS total_variants,
       CAST((SELECT count(*) FROM assignments) AS BIGINT) AS total_assignments,
       CAST((SELECT count(*) FROM app_users WHERE is_active) AS BIGINT) AS active_users,
       CAST((SELECT count(*) FROM exp_events) AS BIGINT) AS total_events,
       CAST((SELECT count(*) FROM experiments) + (SELECT count(*) FROM variants) + (SELECT count(*) FROM assignments)
            + (SELECT count(*) FROM app_users) + (SELECT count(*) FROM exp_events) AS BIGINT) AS total_records
"""

FUNNEL_SUMMARY_SQL = f"""
WITH q AS (SELECT experiment_id, variant_id, user_id, "timestamp" AS ts, {ETYPE} AS t FROM exp_events
           WHERE variant_id IS NOT NULL AND {POST}),
g AS (SELECT DISTINCT experiment_id, variant_id FROM q),
s1 AS (SELECT experiment_id, variant_id, user_id, min(ts) AS t1 FROM q WHERE t = 'exposure' GROUP BY 1, 2, 3),
s2 AS (SELECT s1.experiment_id, s1.variant_id, s1.user_id, min(q.ts) AS t2 FROM s1 JOIN q USING (experiment_id, variant_id, user_id)
       WHERE q.t = 'click' AND q.ts >= s1.t1 GROUP BY 1, 2, 3),
s3 AS (SELECT s2.experiment_id, s2.variant_id, s2.user_id, min(q.ts) AS t3 FROM s2 JOIN q USING (experiment_id, variant_id, user_id)
       WHERE q.t = 'conversion' AND q.ts >= s2.t2 GROUP BY 1, 2, 3),
c1 AS (SELECT experiment_id, variant_id, count(*) AS n FROM s1 GROUP BY 1, 2),
c3 AS (SELECT experiment_id, variant_id, count(*) AS n FROM s3 GROUP BY 1, 2)
SELECT g.experiment_id, g.variant_id, CAST(COALESCE(c1.n, 0) AS BIGINT) AS entered,
       CAST(COALESCE(c3.n, 0) AS BIGINT) AS completed,
       CASE WHEN COALESCE(c1.n, 0) > 0 THEN round(100.0 * COALESCE(c3.n, 0) / c1.n, 2) ELSE 0 END AS overall_rate
FROM g LEFT JOIN c1 USING (experiment_id, variant_id) LEFT JOIN c3 USING (experiment_id, variant_id)
"""

VALIDATE_BATCH_EVENTS_SQL = """
SELECT e.id, e.experiment_id, e.user_id,
       len(list_filter([
         CASE WHEN NOT COALESCE(e.experiment_id > 0, false) OR x.id IS NULL THEN 'unknown_experiment' END,
         CASE WHEN length(e.user_id) NOT BETWEEN 1 AND 255 OR e.user_id IS NULL THEN 'bad_user_id' END,
         CASE WHEN length(e.event_type) NOT BETWEEN 1 AND 50 OR e.event_type IS NULL THEN 'bad_event_type' END,
         CASE WHEN length(e.session_id) > 255 THEN 'bad_session_id' END,
         CASE WHEN length(e.request_id) > 255 THEN 'bad_request_id' END,
         CASE WHEN a.experiment_id IS NULL THEN 'no_assignment' END], lambda c: c IS NOT NULL)) = 0 AS accepted,
       list_filter([
         CASE WHEN NOT COALESCE(e.experiment_id > 0, false) OR x.id IS NULL THEN 'unknown_experiment' END,
         CASE WHEN length(e.user_id) NOT BETWEEN 1 AND 255 OR e.user_id IS NULL THEN 'bad_user_id' END,
         CASE WHEN length(e.event_type) NOT BETWEEN 1 AND 50 OR e.event_type IS NULL THEN 'bad_event_type' END,
         CASE WHEN length(e.session_id) > 255 THEN 'bad_session_id' END,
         CASE WHEN length(e.request_id) > 255 THEN 'bad_request_id' END,
         CASE WHEN a.experiment_id IS NULL THEN 'no_assignment' END], lambda c: c IS NOT NULL) AS errors
FROM exp_events e LEFT JOIN experiments x ON x.id = e.experiment_id
LEFT JOIN (SELECT DISTINCT experiment_id, user_id FROM assignments) a
  ON a.experiment_id = e.experiment_id AND a.user_id = e.user_id
"""

TABLE_STATS_SQL = """
SELECT 'experiments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, timezone('UTC', min(created_at)) AS min_time,
       timezone('UTC', max(created_at)) AS max_time FROM experiments
UNION ALL SELECT 'variants', count(*), timezone('UTC', min(created_at)), timezone('UTC', max(created_at)) FROM variants
UNION ALL SELECT 'app_users', count(*), timezone('UTC', min(created_at)), timezone('UTC', max(created_at)) FROM app_users
UNION ALL SELECT 'assignments', count(*), timezone('UTC', min(assigned_at)), timezone('UTC', max(assigned_at)) FROM assignments
UNION ALL SELECT 'exp_events', count(*), timezone('UTC', min("timestamp")), timezone('UTC', max("timestamp")) FROM exp_events
UNION ALL SELECT 'outbox_events', count(*), timezone('UTC', min(created_at)), timezone('UTC', max(created_at)) FROM outbox_events
"""

TOPIC_METRICS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, value FROM stream_records)
SELECT topic, CAST(count(*) AS BIGINT) AS consumed, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_messages,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT json_valid(value)) AS BIGINT) AS undecodable,
       CAST(count(*) - count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS processed,
       COALESCE((count(*) FILTER (WHERE value IS NOT NULL) - count(*) FILTER (WHERE value IS NOT NULL AND NOT json_valid(value)))
                * 1.0 / NULLIF(count(*) FILTER (WHERE value IS NOT NULL), 0), 0) AS success_rate
FROM m GROUP BY topic
"""

USER_ANALYTICS_SQL = f"""
WITH agg AS (
  SELECT user_id, count(*) AS event_count, count(*) FILTER (WHERE {ETYPE} = 'conversion') AS conversions,
         count(*) FILTER (WHERE {ETYPE} = 'click') AS clicks, count(*) FILTER (WHERE {ETYPE} = 'page_view') AS views
  FROM exp_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' GROUP BY user_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY event_count DESC, user_id) AS rank FROM agg)
SELECT r.user_id, u.name AS user_name, u.email AS user_email, u.is_active, CAST(event_count AS BIGINT) AS event_count,
       CAST(conversions AS BIGINT) AS conversions, CAST(clicks AS BIGINT) AS clicks, CAST(views AS BIGINT) AS views,
       CAST(rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN app_users u ON u.user_id = r.user_id WHERE rank <= 100
"""

USER_SEGMENT_ANALYSIS_SQL = f"""
WITH agg AS (
  SELECT user_id, experiment_id, variant_id, count(*) AS event_count,
         count(*) FILTER (WHERE {ETYPE} = 'conversion') AS conversions,
         count(*) FILTER (WHERE {ETYPE} = 'click') AS clicks
  FROM exp_events WHERE "timestamp" >= TIMESTAMPTZ '2025-03-25 00:00:00+00' GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (ORDER BY event_count DESC, user_id NULLS FIRST, experiment_id NULLS FIRST,
                                         variant_id NULLS FIRST) AS rank FROM agg)
SELECT r.user_id, r.experiment_id, r.variant_id, u.name AS user_name, u.is_active, x.name AS experiment_name,
       v.name AS variant_name, CAST(event_count AS BIGINT) AS event_count, CAST(conversions AS BIGINT) AS conversions,
       CAST(clicks AS BIGINT) AS clicks, CAST(rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN app_users u ON u.user_id = r.user_id LEFT JOIN experiments x ON x.id = r.experiment_id
LEFT JOIN variants v ON v.id = r.variant_id WHERE rank <= 50
"""

EXPERIMENT_USER_WIDE_SQL = """
SELECT a.id AS assignment_id, x.key AS experiment_key, x.name AS experiment_name, x.status AS experiment_status,
       v.key AS variant_key, v.is_control, a.user_id, u.email AS user_email, u.is_active AS user_active,
       timezone('UTC', a.assigned_at) AS assigned_at, timezone('UTC', a.enrolled_at) AS enrolled_at
FROM assignments a JOIN experiments x ON x.id = a.experiment_id
JOIN variants v ON v.id = a.variant_id AND v.experiment_id = a.experiment_id JOIN app_users u ON u.user_id = a.user_id
"""

USER_PROFILE_WIDE_SQL = """
SELECT u.user_id, u.name, u.email, u.is_active, a.id AS assignment_id, a.experiment_id, x.name AS experiment_name,
       x.status AS experiment_status, a.variant_id, timezone('UTC', a.assigned_at) AS assigned_at
FROM app_users u LEFT JOIN assignments a ON a.user_id = u.user_id LEFT JOIN experiments x ON x.id = a.experiment_id
"""

TREND_ANALYSIS_SQL = f"""
WITH ev AS (SELECT *, {UTC_DATE.format(c='"timestamp"')} AS event_date FROM exp_events
            WHERE {UTC_DATE.format(c='"timestamp"')} >= DATE '2025-03-18'),
agg AS (SELECT event_date, experiment_id, variant_id, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
               avg(CASE WHEN {ETYPE} = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate FROM ev GROUP BY 1, 2, 3)
SELECT agg.event_date, agg.experiment_id, agg.variant_id, x.name AS experiment_name, v.name AS variant_name,
       v.is_control, CAST(total_events AS BIGINT) AS total_events, CAST(unique_users AS BIGINT) AS unique_users,
       conversion_rate
FROM agg LEFT JOIN experiments x ON x.id = agg.experiment_id LEFT JOIN variants v ON v.id = agg.variant_id
"""

EXPERIMENT_TREND_HISTORY_SQL = f"""
WITH agg AS (SELECT {UTC_DATE.format(c='"timestamp"')} AS event_date, count(*) AS total_events,
                    count(DISTINCT user_id) AS unique_users,
                    avg(CASE WHEN {ETYPE} = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate
             FROM exp_events WHERE experiment_id = 1 GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY event_date DESC) AS days_back FROM agg)
SELECT event_date, CAST(total_events AS BIGINT) AS total_events, CAST(unique_users AS BIGINT) AS unique_users,
       conversion_rate, CAST(days_back AS INTEGER) AS days_back FROM ranked WHERE days_back <= 90
"""

EXPERIMENT_DETAILS_SQL = f"""
WITH agg AS (SELECT variant_id, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
                    avg(CASE WHEN etype = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate, avg(score_n) AS avg_score
             FROM ({EVENTS_TYPED}) WHERE experiment_id = 1 AND event_date >= DATE '2025-03-25' GROUP BY 1)
SELECT agg.variant_id, v.name AS variant_name, v.is_control, v.allocation_pct, CAST(total_events AS BIGINT) AS total_events,
       CAST(unique_users AS BIGINT) AS unique_users, conversion_rate, avg_score
FROM agg LEFT JOIN variants v ON v.id = agg.variant_id
"""

EVENT_LISTING_PAGE_SQL = f"""
WITH m AS (SELECT id, user_id, event_type, "timestamp" FROM exp_events WHERE experiment_id = 1 AND {ETYPE} = 'click'),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, id) AS position FROM m)
SELECT id, user_id, event_type, timezone('UTC', "timestamp") AS "timestamp", CAST(position AS BIGINT) AS position,
       CAST((SELECT count(*) FROM m) AS BIGINT) AS total, 3 AS page
FROM ranked WHERE position > 200 AND position <= 300
"""

ACTIVE_EXPERIMENTS_SQL = """
WITH a AS (SELECT * FROM experiments WHERE status = 'ACTIVE'),
ranked AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS position FROM a),
vc AS (SELECT experiment_id, count(*) AS n FROM variants GROUP BY 1)
SELECT r.id, r.key, r.name, timezone('UTC', r.created_at) AS created_at, CAST(COALESCE(vc.n, 0) AS BIGINT) AS variant_count,
       CAST(position AS BIGINT) AS position, CAST((SELECT count(*) FROM a) AS BIGINT) AS total
FROM ranked r LEFT JOIN vc ON vc.experiment_id = r.id WHERE position <= 20
"""

DAILY_METRICS_SQL = f"""
WITH ev AS (SELECT e.experiment_id, e.variant_id, e.user_id, {UTC_DATE.format(c='e."timestamp"')} AS date,
                   {ETYPE.replace('event_type', 'e.event_type')} = 'conversion' AS conv, v.key AS variant_key
            FROM exp_events e LEFT JOIN variants v ON v.id = e.variant_id
            WHERE e.variant_id IS NOT NULL AND e."timestamp" >= e.assignment_at)
SELECT experiment_id, date, variant_key, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) AS BIGINT) AS total_events, CAST(count(DISTINCT CASE WHEN conv THEN user_id END) AS BIGINT) AS conversions
FROM ev WHERE date >= DATE '2025-03-25' AND date < DATE '2025-04-01' GROUP BY 1, 2, 3
"""

TIER_EVENTS_SQL = f"""
SELECT id, experiment_id, {UTC_DATE.format(c='"timestamp"')} AS event_date,
       CASE WHEN {UTC_DATE.format(c='"timestamp"')} >= DATE '2025-03-01' THEN 'hot'
            WHEN {UTC_DATE.format(c='"timestamp"')} >= DATE '2024-10-01' THEN 'warm'
            WHEN {UTC_DATE.format(c='"timestamp"')} >= DATE '2023-04-01' THEN 'cold' ELSE 'expired' END AS tier
FROM exp_events
"""

RETENTION_CLEANUP_SQL = """
SELECT 'exp_events' AS table_name, 90 AS retention_days, TIMESTAMP '2025-01-15 00:00:00' AS cutoff,
       CAST(count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2025-01-15 00:00:00+00') AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2025-01-15 00:00:00+00') AS BIGINT) AS deleted_rows,
       CAST(count(*) FILTER (WHERE NOT COALESCE("timestamp" < TIMESTAMPTZ '2025-01-15 00:00:00+00', false)) AS BIGINT)
         AS remaining_rows FROM exp_events
UNION ALL
SELECT 'outbox_events', 30, TIMESTAMP '2025-03-16 00:00:00',
       count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' AND processed_at IS NOT NULL),
       count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' AND processed_at IS NOT NULL),
       count(*) FILTER (WHERE NOT COALESCE(created_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' AND processed_at IS NOT NULL, false))
FROM outbox_events
UNION ALL
SELECT 'assignments', 365, TIMESTAMP '2024-04-15 00:00:00',
       count(*) FILTER (WHERE assigned_at < TIMESTAMPTZ '2024-04-15 00:00:00+00'),
       count(*) FILTER (WHERE assigned_at < TIMESTAMPTZ '2024-04-15 00:00:00+00'),
       count(*) FILTER (WHERE NOT COALESCE(assigned_at < TIMESTAMPTZ '2024-04-15 00:00:00+00', false)) FROM assignments
UNION ALL
SELECT 'experiments', 730, TIMESTAMP '2023-04-16 00:00:00',
       count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2023-04-16 00:00:00+00'),
       count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2023-04-16 00:00:00+00'),
       count(*) FILTER (WHERE NOT COALESCE(created_at < TIMESTAMPTZ '2023-04-16 00:00:00+00', false)) FROM experiments
"""

CASCADE_DELETE_EXPERIMENTS_SQL = """
WITH doomed AS (SELECT id FROM experiments WHERE status = 'ARCHIVED')
SELECT 'experiments' AS table_name, CAST(count(*) FILTER (WHERE id IN (SELECT id FROM doomed)) AS BIGINT) AS deleted_rows,
       CAST(count(*) FILTER (WHERE id NOT IN (SELECT id FROM doomed)) AS BIGINT) AS remaining_rows FROM experiments
UNION ALL SELECT 'variants', count(*) FILTER (WHERE experiment_id IN (SELECT id FROM doomed)),
       count(*) FILTER (WHERE experiment_id NOT IN (SELECT id FROM doomed) OR experiment_id IS NULL) FROM variants
UNION ALL SELECT 'assignments', count(*) FILTER (WHERE experiment_id IN (SELECT id FROM doomed)),
       count(*) FILTER (WHERE experiment_id NOT IN (SELECT id FROM doomed) OR experiment_id IS NULL) FROM assignments
UNION ALL SELECT 'exp_events', count(*) FILTER (WHERE experiment_id IN (SELECT id FROM doomed)),
       count(*) FILTER (WHERE experiment_id NOT IN (SELECT id FROM doomed) OR experiment_id IS NULL) FROM exp_events
"""

CDC_ROUTE_TABLES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, value
           FROM cdc_messages)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN regexp_matches(topic, '^experiments[.]public[.]')
            THEN 'experiments_' || regexp_extract(topic, '^experiments[.]public[.](.*)$', 1) ELSE topic END AS target_table,
       CASE WHEN json_valid(value) THEN json_extract_string(value, '$.op') END AS op,
       CASE WHEN json_valid(value) THEN json_extract_string(value, '$.source.table') END AS source_table
FROM m
"""

EXPERIMENT_COMPARISON_SQL = f"""
WITH ev AS (SELECT * FROM ({EVENTS_TYPED}) WHERE event_date >= DATE '2025-03-25' AND event_date < DATE '2025-04-01'),
agg AS (SELECT experiment_id, variant_id, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
               avg(CASE WHEN etype = 'conversion' THEN 1.0 ELSE 0.0 END) AS conversion_rate, avg(score_n) AS avg_score
        FROM ev GROUP BY 1, 2),
rows AS (SELECT agg.*, v.name AS variant_name, v.is_control FROM agg JOIN variants v ON v.id = agg.variant_id),
ctrl AS (SELECT experiment_id, arg_min(conversion_rate, variant_id) AS c_rate FROM rows WHERE is_control GROUP BY 1)
SELECT r.experiment_id, r.variant_id, x.name AS experiment_name, r.variant_name, r.is_control,
       CAST(r.total_events AS BIGINT) AS total_events, CAST(r.unique_users AS BIGINT) AS unique_users,
       r.conversion_rate, r.avg_score,
       CASE WHEN r.is_control THEN 0.0 ELSE (r.conversion_rate - c.c_rate) * 100 END AS lift_percentage
FROM rows r LEFT JOIN ctrl c ON c.experiment_id = r.experiment_id LEFT JOIN experiments x ON x.id = r.experiment_id
"""

EXPERIMENT_PERFORMANCE_SQL = f"""
WITH d AS (
  SELECT experiment_id, variant_id, CAST(count(*) AS BIGINT) AS total_events,
         CAST(count(*) FILTER (WHERE etype = 'exposure') AS BIGINT) AS exposures,
         CAST(count(*) FILTER (WHERE etype = 'conversion') AS BIGINT) AS conversions,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
         COALESCE(count(*) FILTER (WHERE etype = 'conversion') * 1.0
                  / NULLIF(count(*) FILTER (WHERE etype = 'exposure'), 0), 0) AS conversion_rate,
         sum(value_n) / count(DISTINCT user_id) AS avg_value_per_user, avg(sd_n) AS avg_session_duration
  FROM ({EVENTS_TYPED}) WHERE {VALID} AND event_date = DATE '2025-03-31' GROUP BY 1, 2)
SELECT x.id AS experiment_id, v.id AS variant_id, x.name AS experiment_name, x.status, v.name AS variant_name,
       v.is_control, v.allocation_pct, d.total_events, d.exposures, d.conversions, d.unique_users, d.conversion_rate,
       d.avg_value_per_user, d.avg_session_duration
FROM experiments x LEFT JOIN variants v ON v.experiment_id = x.id
LEFT JOIN d ON d.experiment_id = x.id AND d.variant_id = v.id
WHERE x.status = 'ACTIVE'
"""

BUCKETED_EVENT_COUNTS_SQL = f"""
SELECT experiment_id, variant_id, date_trunc('day', timezone('UTC', "timestamp")) AS time_bucket,
       {ETYPE} AS event_type, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM exp_events WHERE {POST} GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT user_id) >= 100
"""

STORAGE_DISTRIBUTION_SQL = f"""
WITH ev AS ({EVENTS_TYPED}),
t AS (
  SELECT 'events' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE event_date >= DATE '2025-03-01') AS hot_rows
  FROM ev
  UNION ALL
  SELECT 'daily_stats', count(*), count(*) FILTER (WHERE event_date >= DATE '2025-03-01')
  FROM (SELECT DISTINCT experiment_id, variant_id, event_date FROM ev WHERE {VALID})
  UNION ALL
  SELECT 'reports', count(*), count(*) FILTER (WHERE event_date >= DATE '2025-03-01')
  FROM (SELECT DISTINCT experiment_id, variant_id, event_date FROM ev WHERE variant_id IS NOT NULL))
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(hot_rows AS BIGINT) AS hot_rows,
       CAST(total_rows - hot_rows AS BIGINT) AS cold_rows, round(100.0 * hot_rows / total_rows, 2) AS hot_percentage
FROM t
"""

INGEST_CDC_ASSIGNMENTS_SQL = """
WITH m AS (
  SELECT kafka_ts, kafka_offset, value FROM cdc_messages
  WHERE topic = 'experiments.public.assignments' AND value IS NOT NULL AND json_valid(value)
    AND json_extract_string(value, '$.op') IN ('r', 'c', 'u') AND json_type(value, '$.after') = 'OBJECT'),
a AS (
  SELECT CAST(json_extract(value, '$.after.experiment_id') AS BIGINT) AS experiment_id,
         json_extract_string(value, '$.after.user_id') AS user_id,
         TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT) AS id,
         CAST(json_extract(value, '$.after.variant_id') AS BIGINT) AS variant_id,
         CAST(json_extract(value, '$.after.version') AS INTEGER) AS version,
         json_extract_string(value, '$.after.source') AS source,
         TRY_CAST(json_extract_string(value, '$.after.assigned_at') AS TIMESTAMPTZ) AS assigned_at,
         TRY_CAST(json_extract_string(value, '$.after.enrolled_at') AS TIMESTAMPTZ) AS enrolled_at,
         TRY_CAST(json_extract_string(value, '$.after.updated_at') AS TIMESTAMPTZ) AS updated_at,
         kafka_ts, kafka_offset
  FROM m),
w AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id
                                   ORDER BY version DESC NULLS LAST, updated_at DESC NULLS LAST, kafka_ts DESC,
                                            kafka_offset DESC) AS rn
      FROM a WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL)
SELECT experiment_id, user_id, id, variant_id, version, source, timezone('UTC', assigned_at) AS assigned_at,
       timezone('UTC', enrolled_at) AS enrolled_at, timezone('UTC', updated_at) AS updated_at,
       CAST(timezone('UTC', assigned_at) AS DATE) AS assignment_date,
       CAST(hour(timezone('UTC', assigned_at)) AS INTEGER) AS assignment_hour, enrolled_at IS NOT NULL AS is_enrolled
FROM w WHERE rn = 1
"""


def _normal_tail(a: str) -> str:
    """P(Z > a) for a >= 0, the same rational approximation as functions/stats.normal_tail."""
    num = ["3.52624965998911e-2", "0.700383064443688", "6.37396220353165", "33.912866078383",
           "112.079291497871", "221.213596169931", "220.206867912376"]
    den = ["8.83883476483184e-2", "1.75566716318264", "16.064177579207", "86.7807322029461",
           "296.564248779674", "637.333633378831", "793.826512519948", "440.413735824752"]

    def horner(cs):
        acc = cs[0]
        for c in cs[1:]:
            acc = f"({acc}) * {a} + {c}"
        return acc

    far = f"{a} + 0.65"
    for k in ("4.0", "3.0", "2.0", "1.0"):
        far = f"{a} + {k} / ({far})"
    e = f"exp(-({a}) * ({a}) / 2)"
    return (f"CASE WHEN {a} > 37 THEN 0.0 WHEN {a} < 7.07106781186547 THEN {e} * ({horner(num)}) / ({horner(den)}) "
            f"ELSE {e} / ({far}) / 2.506628274631 END")


EXPERIMENT_RESULTS_SQL = f"""
WITH ev AS (
  SELECT variant_id, user_id, {ETYPE} = 'conversion' AS conv, {_num_or_null('value')} AS v
  FROM exp_events WHERE variant_id IS NOT NULL AND {POST}),
agg AS (SELECT variant_id, count(DISTINCT user_id) AS uu, count(*) AS n,
               count(DISTINCT CASE WHEN conv THEN user_id END) AS cc, avg(v) AS avg_value FROM ev GROUP BY 1),
kept AS (
  SELECT v.experiment_id, v.id AS variant_id, v.key AS variant_key, v.name AS variant_name, v.is_control,
         agg.uu, agg.n, agg.cc, agg.avg_value, round(100.0 * agg.cc / agg.uu, 2) AS rate,
         agg.cc * 1.0 / agg.uu AS p_hat
  FROM variants v JOIN agg ON agg.variant_id = v.id
  WHERE v.experiment_id IN (SELECT id FROM experiments) AND agg.uu >= 100),
ci AS (
  SELECT *, (p_hat + 3.841458820694124 / (2 * uu)) / (1 + 3.841458820694124 / uu) AS center,
         1.959963984540054 * sqrt((p_hat * (1 - p_hat) + 3.841458820694124 / (4 * uu)) / uu)
           / (1 + 3.841458820694124 / uu) AS margin
  FROM kept),
ctrl AS (SELECT experiment_id, arg_min(variant_id, variant_id) AS c_id, arg_min(rate, variant_id) AS c_rate,
                arg_min(cc, variant_id) AS c_cc, arg_min(uu, variant_id) AS c_uu
         FROM kept WHERE is_control GROUP BY 1),
z AS (
  SELECT ci.*, c.c_id, c.c_rate, c.c_cc, c.c_uu,
         (c.c_cc + ci.cc) * 1.0 / (c.c_uu + ci.uu) AS pool
  FROM ci LEFT JOIN ctrl c ON c.experiment_id = ci.experiment_id),
zz AS (
  SELECT *, sqrt(pool * (1 - pool) * (1.0 / c_uu + 1.0 / uu)) AS se FROM z),
zs AS (
  SELECT *, CASE WHEN se > 0 THEN abs((cc * 1.0 / uu - c_cc * 1.0 / c_uu) / se) END AS az FROM zz)
SELECT experiment_id, variant_id, variant_key, variant_name, is_control, CAST(uu AS BIGINT) AS unique_users,
       CAST(n AS BIGINT) AS total_events, CAST(cc AS BIGINT) AS conversion_count, rate AS conversion_rate, avg_value,
       least(100.0, greatest(0.0, center - margin) * 100) AS ci_lower, least(100.0, least(1.0, center + margin) * 100) AS ci_upper,
       CASE WHEN c_id IS NOT NULL AND NOT is_control
            THEN CASE WHEN c_rate = 0 THEN 0.0 ELSE round((rate - c_rate) / c_rate * 100, 2) END END AS lift_vs_control,
       CASE WHEN c_id IS NOT NULL AND NOT is_control
            THEN CASE WHEN az IS NULL THEN 1.0 ELSE round(least(1.0, 2 * ({_normal_tail('az')})), 4) END END AS p_value,
       CASE WHEN c_id IS NOT NULL AND NOT is_control
            THEN (CASE WHEN az IS NULL THEN 1.0 ELSE round(least(1.0, 2 * ({_normal_tail('az')})), 4) END) < 0.05 END
         AS is_significant
FROM zs
"""

_RECORDS = """
  SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN value IS NULL THEN []::VARCHAR[] ELSE json_keys(value) END AS k,
         json_extract_string(value, '$.event_type') AS et
  FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, value
        FROM stream_records)
  WHERE value IS NULL OR (json_valid(value) AND json_type(value) = 'OBJECT')
"""

_TYPED_RECORDS = f"""
  SELECT *,
    CASE WHEN list_contains(k, 'event_type') OR list_contains(k, 'event_name') THEN 'event'
         WHEN list_contains(k, 'experiment_id') AND list_contains(k, 'variants') THEN 'experiment'
         WHEN list_contains(k, 'user_id') AND list_contains(k, 'assignment_id') THEN 'assignment'
         WHEN list_contains(k, 'optimization_type') OR list_contains(k, 'improvement_percentage') THEN 'optimization'
         WHEN list_contains(k, 'user_id') AND (list_contains(k, 'profile') OR list_contains(k, 'preferences')
              OR list_contains(k, 'segment')) THEN 'user_data'
         WHEN list_contains(k, 'metrics') OR list_contains(k, 'aggregates') OR list_contains(k, 'timestamp')
              OR list_contains(k, 'dimensions') THEN 'analytics'
         WHEN len(k) > 10 AND list_contains(k, 'timestamp') THEN 'event'
         ELSE 'unknown' END AS data_type,
    len(list_intersect(k, ['user_journey', 'session_id', 'referrer', 'page_content', 'interaction_sequence',
                           'device_info', 'location', 'experiment_variants', 'personalization_data'])) >= 3 AS rich
  FROM ({_RECORDS})
"""

CLASSIFY_RECORDS_SQL = f"""
WITH t AS ({_TYPED_RECORDS})
SELECT topic, kafka_partition, kafka_offset, data_type,
  CASE WHEN data_type = 'event' AND et IN ('conversion', 'signup', 'purchase', 'error') THEN 'real_time'
       WHEN data_type = 'event' THEN 'near_real_time' WHEN data_type = 'assignment' THEN 'real_time'
       WHEN data_type IN ('experiment', 'optimization') THEN 'ai_enhanced' WHEN data_type = 'analytics' THEN 'batch'
       WHEN data_type = 'user_data' THEN 'near_real_time' ELSE 'batch' END AS processing_type,
  CASE WHEN data_type = 'unknown' THEN ['operational'] ELSE list_filter([
       CASE WHEN data_type IN ('experiment', 'assignment', 'user_data') THEN 'operational' END,
       CASE WHEN data_type IN ('event', 'analytics') THEN 'analytical' END,
       CASE WHEN data_type IN ('experiment', 'optimization') OR (data_type = 'event' AND rich) THEN 'semantic' END,
       CASE WHEN data_type IN ('assignment', 'user_data') THEN 'cache' END], lambda x: x IS NOT NULL) END AS storage_types,
  CAST(CASE WHEN data_type = 'event' AND et IN ('error', 'failure') THEN 1 WHEN data_type = 'assignment' THEN 2
       WHEN data_type = 'event' AND et IN ('conversion', 'purchase') THEN 3 WHEN data_type = 'experiment' THEN 4
       WHEN data_type = 'event' THEN 5 WHEN data_type = 'user_data' THEN 6
       WHEN data_type IN ('analytics', 'optimization') THEN 7 ELSE 8 END AS INTEGER) AS priority,
  data_type IN ('experiment', 'optimization') OR (data_type = 'event' AND rich)
    OR (data_type = 'user_data' AND list_contains(k, 'behavior')) AS ai_enhanced,
  rich AS rich_context,
  least(1.0, 0.5 + CASE WHEN data_type = 'unknown' THEN 0 ELSE 0.3 END + 0.2 * CASE data_type
       WHEN 'experiment' THEN len(list_intersect(k, ['experiment_id', 'variants', 'hypothesis'])) / 3.0
       WHEN 'event' THEN len(list_intersect(k, ['event_type', 'event_name', 'timestamp'])) / 3.0
       WHEN 'user_data' THEN len(list_intersect(k, ['user_id', 'profile', 'preferences'])) / 3.0
       WHEN 'assignment' THEN len(list_intersect(k, ['assignment_id', 'variant_id'])) / 2.0
       WHEN 'optimization' THEN len(list_intersect(k, ['optimization_type', 'improvement_percentage'])) / 2.0
       ELSE 0 END) AS confidence
FROM t
"""

ROUTE_DESTINATIONS_SQL = f"""
WITH t AS ({_TYPED_RECORDS}),
d AS (SELECT topic, kafka_partition, kafka_offset, data_type, list_filter([
        CASE WHEN data_type IN ('experiment', 'assignment', 'user_data')
                  OR (data_type = 'event' AND et IN ('error', 'failure')) THEN 'postgresql' END,
        CASE WHEN data_type IN ('assignment', 'user_data') THEN 'redis' END,
        CASE WHEN data_type IN ('event', 'analytics') THEN 'clickhouse' END,
        CASE WHEN data_type IN ('experiment', 'optimization') OR (data_type = 'event' AND rich)
                  OR (data_type = 'user_data' AND list_contains(k, 'behavior')) THEN 'chromadb' END],
        lambda x: x IS NOT NULL) AS destinations FROM t)
SELECT topic, kafka_partition, kafka_offset, data_type, destinations, CAST(len(destinations) AS INTEGER) AS destination_count
FROM d
"""

PARSE_JSON_OR_RAW_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, value
           FROM stream_records),
c AS (SELECT *, value IS NULL OR COALESCE(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok
      FROM m)
SELECT topic, kafka_partition, kafka_offset, ok AS is_valid,
       CASE WHEN value IS NULL THEN '{}' WHEN ok THEN CAST(json(CASE WHEN ok THEN value END) AS VARCHAR) END AS data,
       CASE WHEN NOT ok THEN value END AS raw_data, NOT ok AS deserialization_error
FROM c
"""

UPSERT_ASSIGNMENTS_SQL = """
WITH m AS (
  SELECT kafka_ts, kafka_offset, value FROM cdc_messages
  WHERE topic = 'experiments.public.assignments' AND value IS NOT NULL AND json_valid(value)
    AND json_extract_string(value, '$.op') IN ('r', 'c', 'u') AND json_type(value, '$.after') = 'OBJECT'),
a AS (
  SELECT CAST(json_extract(value, '$.after.experiment_id') AS BIGINT) AS experiment_id,
         json_extract_string(value, '$.after.user_id') AS user_id,
         TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT) AS id,
         CAST(json_extract(value, '$.after.variant_id') AS BIGINT) AS variant_id,
         CAST(json_extract(value, '$.after.version') AS INTEGER) AS version,
         json_extract_string(value, '$.after.source') AS source,
         json_extract_string(value, '$.after.context') AS context,
         TRY_CAST(json_extract_string(value, '$.after.assigned_at') AS TIMESTAMPTZ) AS assigned_at,
         TRY_CAST(json_extract_string(value, '$.after.enrolled_at') AS TIMESTAMPTZ) AS enrolled_at,
         TRY_CAST(json_extract_string(value, '$.after.updated_at') AS TIMESTAMPTZ) AS updated_at,
         kafka_ts, kafka_offset
  FROM m),
b AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY version DESC NULLS LAST,
                                     updated_at DESC NULLS LAST, kafka_ts DESC, kafka_offset DESC) AS rn
        FROM a WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1)
SELECT COALESCE(s.experiment_id, b.experiment_id) AS experiment_id, COALESCE(s.user_id, b.user_id) AS user_id,
       CASE WHEN s.id IS NOT NULL THEN s.id ELSE b.id END AS id,
       CASE WHEN b.experiment_id IS NOT NULL THEN b.variant_id ELSE s.variant_id END AS variant_id,
       CASE WHEN b.experiment_id IS NOT NULL THEN b.source ELSE s.source END AS source,
       CASE WHEN b.experiment_id IS NOT NULL THEN b.context ELSE s.context END AS context,
       CASE WHEN s.id IS NOT NULL THEN s.version ELSE b.version END AS version,
       timezone('UTC', CASE WHEN s.id IS NOT NULL THEN s.assigned_at ELSE b.assigned_at END) AS assigned_at,
       timezone('UTC', CASE WHEN s.id IS NOT NULL THEN s.enrolled_at ELSE b.enrolled_at END) AS enrolled_at,
       timezone('UTC', CASE WHEN b.experiment_id IS NOT NULL THEN b.updated_at ELSE s.updated_at END) AS updated_at,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN b.experiment_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM assignments s FULL OUTER JOIN b ON s.experiment_id = b.experiment_id AND s.user_id = b.user_id
"""

_CAPTURED_EVENTS = """
  WITH m AS (
    SELECT topic, kafka_ts, kafka_offset, value FROM cdc_messages
    WHERE topic IN ('experiments.public.events', 'experiments.public.outbox_events') AND value IS NOT NULL
      AND json_valid(value) AND json_extract_string(value, '$.op') IN ('r', 'c', 'u')
      AND json_type(value, '$.after') = 'OBJECT'),
  r AS (
    SELECT topic, kafka_ts, kafka_offset,
           CASE WHEN topic = 'experiments.public.events' THEN json_extract(value, '$.after')
                WHEN lower(json_extract_string(value, '$.after.aggregate_type')) = 'event'
                     AND json_valid(json_extract_string(value, '$.after.payload'))
                THEN CAST(json_extract_string(value, '$.after.payload') AS JSON) END AS row_json,
           json_extract_string(value, '$.after.aggregate_id') AS aggregate_id
    FROM m
    WHERE topic = 'experiments.public.events' OR lower(json_extract_string(value, '$.after.aggregate_type')) = 'event'),
  e AS (
    SELECT COALESCE(json_extract_string(row_json, '$.id'), json_extract_string(row_json, '$.event_id'),
                    CASE WHEN topic = 'experiments.public.outbox_events' THEN aggregate_id END) AS id,
           TRY_CAST(json_extract(row_json, '$.experiment_id') AS BIGINT) AS experiment_id,
           json_extract_string(row_json, '$.user_id') AS user_id,
           TRY_CAST(json_extract_string(row_json, '$.timestamp') AS TIMESTAMPTZ) AS ts,
           TRY_CAST(json_extract(row_json, '$.variant_id') AS BIGINT) AS variant_id,
           json_extract_string(row_json, '$.variant_key') AS variant_key,
           json_extract_string(row_json, '$.event_type') AS event_type,
           TRY_CAST(json_extract_string(row_json, '$.assignment_at') AS TIMESTAMPTZ) AS assignment_at,
           json_extract_string(row_json, '$.properties') AS properties,
           json_extract_string(row_json, '$.session_id') AS session_id,
           kafka_ts, kafka_offset
    FROM r)
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_ts DESC, kafka_offset DESC) AS rn
                 FROM e WHERE id IS NOT NULL) WHERE rn = 1
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH c AS ({_CAPTURED_EVENTS}),
f AS (SELECT COALESCE(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts,
             COALESCE(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') < TIMESTAMPTZ '1971-01-01 00:00:00+00' AS epoch,
             user_id IS NULL OR trim(user_id) = '' AS empty_user, experiment_id IS NULL OR experiment_id = 0 AS zero_exp
      FROM c),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE epoch) AS ep, count(*) FILTER (WHERE empty_user) AS eu,
             count(*) FILTER (WHERE zero_exp) AS ze,
             count(*) FILTER (WHERE NOT (epoch OR empty_user OR zero_exp)) AS valid, max(ts) AS latest FROM f)
SELECT CAST(total AS BIGINT) AS total_events, CAST(ep AS BIGINT) AS epoch_timestamps, CAST(eu AS BIGINT) AS empty_user_ids,
       CAST(ze AS BIGINT) AS zero_experiment_ids, CAST(valid AS BIGINT) AS valid_events,
       round(100.0 * valid / total, 2) AS valid_pct, timezone('UTC', latest) AS latest_event,
       CASE WHEN round(100.0 * valid / total, 2) >= 99 THEN 'healthy'
            WHEN round(100.0 * valid / total, 2) >= 90 THEN 'degraded' ELSE 'unhealthy' END AS health
FROM a
"""

RECONCILE_SOURCE_SINK_SQL = f"""
WITH k AS (SELECT id, experiment_id FROM ({_CAPTURED_EVENTS})),
s AS (SELECT DISTINCT ON (id) id, experiment_id FROM exp_events),
j AS (SELECT COALESCE(s.id, k.id) AS id, CASE WHEN s.id IS NOT NULL THEN s.experiment_id ELSE k.experiment_id END AS exp,
             s.id IS NOT NULL AS in_s, k.id IS NOT NULL AS in_k
      FROM s FULL OUTER JOIN k ON s.id = k.id)
SELECT exp AS experiment_id, CAST(count(*) FILTER (WHERE in_s) AS BIGINT) AS source_events,
       CAST(count(*) FILTER (WHERE in_k) AS BIGINT) AS sink_events,
       CAST(count(*) FILTER (WHERE in_s AND NOT in_k) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE in_k AND NOT in_s) AS BIGINT) AS extra,
       CASE WHEN count(*) FILTER (WHERE in_s) > 0
            THEN round(100.0 * count(*) FILTER (WHERE in_s AND NOT in_k) / count(*) FILTER (WHERE in_s), 2) END AS loss_pct
FROM j GROUP BY exp
"""

INGEST_CDC_EVENTS_SQL = f"""
WITH c AS ({_CAPTURED_EVENTS}),
t AS (SELECT id, experiment_id, NULLIF(user_id, '') AS user_id, variant_id, variant_key, event_type, ts AS "timestamp",
             assignment_at, properties, session_id FROM c)
SELECT id, experiment_id, user_id, variant_id, variant_key, event_type, timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', assignment_at) AS assignment_at, properties, session_id,
       {UTC_DATE.format(c='"timestamp"')} AS event_date, CAST({UTC_HOUR.format(c='"timestamp"')} AS INTEGER) AS event_hour,
       NULLIF(CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.page') END, '') AS page,
       NULLIF(CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.device') END, '') AS device,
       {_num('value')} AS value, {_num('score', True)} AS score, {_num('duration', True)} AS duration,
       {_num('session_duration', True)} AS session_duration,
       {ETYPE} = 'conversion' AS is_conversion, {ETYPE} = 'exposure' AS is_exposure, {ETYPE} = 'click' AS is_click,
       {ETYPE} = 'page_view' AS is_pageview, {VALID} AS is_valid
FROM t
"""

STREAM_HOURLY_COUNTERS_SQL = f"""
SELECT experiment_id, variant_id, {ETYPE} AS event_type, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
       CAST(count(*) AS BIGINT) AS count
FROM exp_events GROUP BY 1, 2, 3, 4
"""

STREAM_ENRICH_VALIDITY_SQL = """
SELECT e.id, e.experiment_id, e.user_id, a.variant_id AS assigned_variant_id,
       timezone('UTC', a.assigned_at) AS assigned_at,
       CASE WHEN a.assigned_at IS NULL THEN 'no_assignment' WHEN e."timestamp" < a.assigned_at THEN 'pre_assignment'
            ELSE 'post_assignment' END AS flag,
       COALESCE(e.variant_id IS NOT NULL AND e.variant_id IS DISTINCT FROM a.variant_id, false) AS variant_mismatch
FROM exp_events e LEFT JOIN assignments a ON a.experiment_id = e.experiment_id AND a.user_id = e.user_id
"""

USER_JOURNEYS_SQL = f"""
WITH g AS (
  SELECT experiment_id, user_id, list({ETYPE} ORDER BY "timestamp", id) AS journey, count(*) AS n,
         sum({_num('value')}) AS total_value, count(DISTINCT session_id) AS sessions, max(variant_id) AS vid
  FROM exp_events GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT g.experiment_id, g.user_id, v.key AS variant_key, g.journey, CAST(n AS BIGINT) AS event_count, total_value,
       CAST(sessions AS BIGINT) AS sessions
FROM g LEFT JOIN variants v ON v.id = g.vid
"""

USER_TIMELINE_SQL = """
WITH who AS (SELECT user_id FROM exp_events GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1),
r AS (SELECT e.*, row_number() OVER (ORDER BY "timestamp" DESC, id) AS rank
      FROM exp_events e WHERE user_id = (SELECT user_id FROM who))
SELECT r.id, r.experiment_id, v.key AS variant_key, r.event_type, timezone('UTC', r."timestamp") AS "timestamp",
       r.properties, CAST(rank AS INTEGER) AS rank
FROM r LEFT JOIN variants v ON v.id = r.variant_id WHERE rank <= 100
"""

FUNNEL_METRICS_SQL = f"""
WITH q AS (SELECT experiment_id, variant_id, user_id, "timestamp" AS ts, {ETYPE} AS t FROM exp_events
           WHERE variant_id IS NOT NULL AND {POST}),
g AS (SELECT DISTINCT experiment_id, variant_id FROM q),
s1 AS (SELECT experiment_id, variant_id, user_id, min(ts) AS t1 FROM q WHERE t = 'exposure' GROUP BY 1, 2, 3),
s2 AS (SELECT s1.experiment_id, s1.variant_id, s1.user_id, min(q.ts) AS t2 FROM s1 JOIN q USING (experiment_id, variant_id, user_id)
       WHERE q.t = 'click' AND q.ts >= s1.t1 GROUP BY 1, 2, 3),
s3 AS (SELECT s2.experiment_id, s2.variant_id, s2.user_id, min(q.ts) AS t3 FROM s2 JOIN q USING (experiment_id, variant_id, user_id)
       WHERE q.t = 'conversion' AND q.ts >= s2.t2 GROUP BY 1, 2, 3),
c AS (SELECT g.experiment_id, g.variant_id,
             (SELECT count(*) FROM s1 WHERE s1.experiment_id = g.experiment_id AND s1.variant_id = g.variant_id) AS r1,
             (SELECT count(*) FROM s2 WHERE s2.experiment_id = g.experiment_id AND s2.variant_id = g.variant_id) AS r2,
             (SELECT count(*) FROM s3 WHERE s3.experiment_id = g.experiment_id AND s3.variant_id = g.variant_id) AS r3
      FROM g),
u AS (SELECT experiment_id, variant_id, 1 AS step_order, 'exposure' AS step, r1 AS reached, r1 FROM c
      UNION ALL SELECT experiment_id, variant_id, 2, 'click', r2, r1 FROM c
      UNION ALL SELECT experiment_id, variant_id, 3, 'conversion', r3, r1 FROM c)
SELECT u.experiment_id, u.variant_id, v.key AS variant_key, CAST(step_order AS INTEGER) AS step_order, step,
       CAST(reached AS BIGINT) AS users_reached,
       CASE WHEN r1 > 0 THEN round(100.0 * reached / r1, 2) ELSE 0 END AS conversion_rate
FROM u LEFT JOIN variants v ON v.id = u.variant_id
"""

FILTER_EVENTS_BY_PROPERTIES_SQL = f"""
SELECT id, user_id, variant_id, event_type, timezone('UTC', "timestamp") AS "timestamp"
FROM exp_events
WHERE experiment_id = 1 AND {POST} AND json_valid(properties)
  AND json_extract_string(properties, '$.device') = 'mobile' AND json_extract_string(properties, '$.page') = '/checkout'
"""

_CURRENT_PAST = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY created_at DESC, outcome) AS rn
                 FROM past_experiments) WHERE rn = 1
"""

SIMILAR_EXPERIMENTS_SQL = f"""
WITH cur AS ({_CURRENT_PAST}),
ok AS (SELECT * FROM cur WHERE embedding IS NOT NULL AND len(embedding) > 0
       AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS (SELECT q.experiment_id AS query_id, c.experiment_id AS neighbor_id, c.outcome,
                 list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) AS similarity
          FROM ok q JOIN ok c ON c.experiment_id <> q.experiment_id
          WHERE c.outcome IN ('success', 'failure', 'neutral')),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, neighbor_id) AS rank FROM pairs)
SELECT query_id, neighbor_id, similarity, CAST(rank AS INTEGER) AS rank, outcome FROM r
WHERE rank <= 20 AND similarity >= 0.7
"""

SIMILAR_OPTIMIZATIONS_SQL = f"""
WITH cur AS ({_CURRENT_PAST}),
q AS (SELECT * FROM cur WHERE embedding IS NOT NULL AND len(embedding) > 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
c AS (SELECT * FROM optimization_patterns WHERE outcome = 'success' AND improvement_percentage >= 10
      AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS (SELECT q.experiment_id AS query_id, c.optimization_id, c.improvement_percentage,
                 list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) AS similarity
          FROM q, c),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, optimization_id) AS rank FROM pairs)
SELECT query_id, optimization_id, similarity, CAST(rank AS INTEGER) AS rank, improvement_percentage FROM r WHERE rank <= 30
"""

CDC_LAG_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_ts, value FROM cdc_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_extract_string(value, '$.op') IN ('r', 'c', 'u')
    AND json_type(value, '$.after') = 'OBJECT'),
c AS (
  SELECT json_extract_string(value, '$.source.table') AS source_table, kafka_ts,
         CASE WHEN topic = 'experiments.public.events'
                THEN TRY_CAST(json_extract_string(value, '$.after.timestamp') AS TIMESTAMPTZ)
              WHEN topic = 'experiments.public.outbox_events'
                THEN TRY_CAST(json_extract_string(CASE WHEN json_valid(json_extract_string(value, '$.after.payload'))
                     THEN json_extract_string(value, '$.after.payload') END, '$.timestamp') AS TIMESTAMPTZ)
              WHEN topic = 'experiments.public.assignments'
                THEN TRY_CAST(json_extract_string(value, '$.after.updated_at') AS TIMESTAMPTZ) END AS change_ts
  FROM m),
l AS (SELECT source_table, CAST(timezone('UTC', kafka_ts) AS DATE) AS day,
             (epoch_us(kafka_ts) - epoch_us(change_ts)) / 1e6 AS lag_s
      FROM c WHERE change_ts IS NOT NULL AND change_ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00')
SELECT source_table, day, CAST(count(*) AS BIGINT) AS messages, max(lag_s) AS max_lag_s,
       quantile_cont(lag_s, 0.95) AS p95_lag_s, CAST(count(*) FILTER (WHERE lag_s > 300) AS BIGINT) AS late_messages,
       max(lag_s) > 300 AS alert
FROM l GROUP BY 1, 2
"""

CLASSIFY_PROCESSING_AND_STORAGE_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, data_type, processing_type, storage_types
FROM ({CLASSIFY_RECORDS_SQL})
"""

_NEIGHBOURS = f"""
  SELECT cur.experiment_id, cur.duration_days, cur.industry,
         count(n.neighbor_id) AS total, count(*) FILTER (WHERE n.outcome = 'success') AS successes,
         count(*) FILTER (WHERE n.outcome = 'failure') AS failures
  FROM ({_CURRENT_PAST}) cur LEFT JOIN ({SIMILAR_EXPERIMENTS_SQL}) n ON n.query_id = cur.experiment_id
  GROUP BY 1, 2, 3
"""

OUTCOME_PREDICTION_SQL = f"""
WITH x AS ({_NEIGHBOURS}),
p AS (SELECT *, CASE WHEN total > 0 THEN 0.7 * successes / total + 0.15 END AS p FROM x)
SELECT experiment_id,
       CASE WHEN total = 0 THEN 'unknown' WHEN p > 0.6 THEN 'success' WHEN p > 0.4 THEN 'neutral' ELSE 'failure' END
         AS predicted_outcome,
       round(p, 3) AS success_probability,
       CASE WHEN total > 0 THEN least(0.9, total / 10.0) ELSE 0.0 END AS confidence,
       CAST(total AS BIGINT) AS based_on_similar_experiments
FROM p
"""

RISK_FLAGS_SQL = f"""
WITH x AS ({_NEIGHBOURS}),
r AS (SELECT experiment_id, list_filter([CASE WHEN duration_days < 7 THEN 'sample_size' END,
                                         CASE WHEN industry = 'ecommerce' THEN 'seasonality' END,
                                         CASE WHEN total > 0 AND failures > 0.4 * total THEN 'historical_failure' END],
                                        lambda v: v IS NOT NULL) AS risk_types,
             total > 0 AND failures > 0.4 * total AS hist
      FROM x)
SELECT experiment_id, risk_types, CAST(len(risk_types) AS INTEGER) AS risk_count,
       CASE WHEN hist THEN 'high' WHEN len(risk_types) > 0 THEN 'medium' ELSE 'low' END AS overall_risk_level
FROM r
"""

CONFIDENCE_SCORES_SQL = f"""
WITH x AS ({_NEIGHBOURS}),
m AS (SELECT query_id, count(*) AS m FROM ({SIMILAR_OPTIMIZATIONS_SQL}) GROUP BY 1),
j AS (SELECT x.*, COALESCE(m.m, 0) AS m FROM x LEFT JOIN m ON m.query_id = x.experiment_id)
SELECT experiment_id, CAST(total AS BIGINT) AS similar_count, CAST(m AS BIGINT) AS pattern_count,
       least(1.0, 0.4 + least(0.4, 0.04 * total) + 0.2 * CASE WHEN total > 0 THEN least(0.9, total / 10.0) ELSE 0 END)
         AS prediction_confidence,
       least(1.0, 0.5 + least(0.3, 0.03 * m) + least(0.2, 0.02 * successes)) AS optimization_confidence
FROM j
"""

EXPECTED_IMPACT_SQL = f"""
WITH cur AS ({_CURRENT_PAST}),
s AS (SELECT query_id, count(*) AS n, avg(improvement_percentage) AS mean, stddev_samp(improvement_percentage) AS sd
      FROM ({SIMILAR_OPTIMIZATIONS_SQL}) WHERE improvement_percentage > 0 GROUP BY 1),
j AS (SELECT cur.experiment_id, COALESCE(s.n, 0) AS n, s.mean, CASE WHEN s.n = 1 THEN 10.0 ELSE s.sd END AS sd
      FROM cur LEFT JOIN s ON s.query_id = cur.experiment_id)
SELECT experiment_id, CASE WHEN n > 0 THEN round(mean, 1) ELSE 0.0 END AS expected_lift_percentage,
       CASE WHEN n > 0 THEN round(mean - sd, 1) END AS lower, CASE WHEN n > 0 THEN round(mean + sd, 1) END AS upper,
       CASE WHEN n > 0 THEN least(0.9, n / 10.0) ELSE 0.0 END AS confidence, CAST(n AS BIGINT) AS based_on_experiments
FROM j
"""

EXPERIMENT_STATS_SIMPLE_SQL = """
WITH u AS (SELECT DISTINCT experiment_id, user_id FROM assignments),
e AS (SELECT experiment_id, user_id, count(*) AS n FROM exp_events GROUP BY 1, 2),
j AS (SELECT u.experiment_id, COALESCE(e.n, 0) AS n FROM u LEFT JOIN e USING (experiment_id, user_id))
SELECT experiment_id, CAST(count(*) AS BIGINT) AS total_assignments, CAST(sum(n) AS BIGINT) AS total_events,
       round(sum(n) * 100.0 / count(*), 2) AS events_per_user_pct
FROM j GROUP BY 1
"""

RESULTS_SUMMARY_SQL = f"""
WITH r AS ({EXPERIMENT_RESULTS_SQL}),
best AS (SELECT experiment_id, arg_max(variant_key, conversion_rate * 1e6 - variant_id) AS best_variant,
                max(conversion_rate) AS best_rate, count(*) AS total_variants,
                count(*) FILTER (WHERE is_significant) AS sig FROM r GROUP BY 1),
win AS (SELECT experiment_id, arg_max(variant_key, conversion_rate * 1e6 - variant_id) AS deploy FROM r
        WHERE NOT is_control AND is_significant AND lift_vs_control > 0 GROUP BY 1)
SELECT b.experiment_id, CAST(total_variants AS BIGINT) AS total_variants, best_variant, best_rate AS best_conversion_rate,
       CAST(sig AS BIGINT) AS significant_improvements,
       CASE WHEN w.deploy IS NOT NULL THEN 'Deploy ' || w.deploy || ' - significant improvement detected'
            ELSE 'Continue experiment - no significant difference detected yet' END AS recommendation
FROM best b LEFT JOIN win w USING (experiment_id)
"""

_TREATMENT_ROWS = f"""
  WITH ev AS (SELECT variant_id, user_id, {ETYPE} = 'conversion' AS conv FROM exp_events
              WHERE variant_id IS NOT NULL AND {POST}),
  agg AS (SELECT variant_id, count(DISTINCT user_id) AS n, count(DISTINCT CASE WHEN conv THEN user_id END) AS x
          FROM ev GROUP BY 1),
  rows AS (SELECT v.experiment_id, v.id AS variant_id, v.is_control, COALESCE(agg.n, 0) AS n, COALESCE(agg.x, 0) AS x
           FROM variants v LEFT JOIN agg ON agg.variant_id = v.id),
  ctrl AS (SELECT experiment_id, arg_min(n, variant_id) AS c_n, arg_min(x, variant_id) AS c_x FROM rows
           WHERE is_control GROUP BY 1)
  SELECT r.*, c.c_n, c.c_x, CASE WHEN r.n > 0 THEN r.x * 1.0 / r.n ELSE 0 END AS p,
         CASE WHEN c.c_n > 0 THEN c.c_x * 1.0 / c.c_n ELSE 0 END AS c_p
  FROM rows r JOIN ctrl c USING (experiment_id) WHERE NOT r.is_control
"""

STATISTICAL_ANALYSIS_SQL = f"""
WITH t AS ({_TREATMENT_ROWS}),
z AS (SELECT *, (c_x + x) * 1.0 / NULLIF(c_n + n, 0) AS pool FROM t),
zz AS (SELECT *, CASE WHEN c_n > 0 AND n > 0 THEN sqrt(pool * (1 - pool) * (1.0 / c_n + 1.0 / n)) END AS se FROM z),
pv AS (SELECT *, CASE WHEN se IS NULL OR se = 0 THEN 1.0
                      ELSE least(1.0, 2 * ({_normal_tail('abs((x * 1.0 / n - c_x * 1.0 / c_n) / se)')})) END AS p_value
       FROM zz)
SELECT experiment_id, variant_id,
       CASE WHEN c_p = 0 THEN 0.0 ELSE round((p - c_p) / c_p * 100, 2) END AS lift_percentage,
       round(p - c_p, 4) AS absolute_lift,
       round(least(0.99, greatest(0.05, (n + c_n) / 10000.0)), 3) AS statistical_power, p_value,
       p_value < 0.05 AS is_significant, CAST(n + c_n AS BIGINT) AS sample_size_total,
       CASE WHEN n + c_n > 1000 THEN 'adequate' ELSE 'insufficient' END AS sample_size_adequacy,
       CASE WHEN p_value < 0.05 AND (CASE WHEN c_p = 0 THEN 0.0 ELSE round((p - c_p) / c_p * 100, 2) END) > 0
            THEN 'implement' ELSE 'continue_testing' END AS recommendation
FROM pv
"""

RULE_RECOMMENDATIONS_SQL = f"""
WITH a AS ({STATISTICAL_ANALYSIS_SQL})
SELECT experiment_id, variant_id, 'implementation' AS type, 'high' AS priority, 0.9 AS confidence FROM a
WHERE is_significant AND lift_percentage > 0
UNION ALL
SELECT experiment_id, variant_id, 'sample_size', 'medium', 0.8 FROM a WHERE sample_size_total < 1000
"""

STATISTICAL_POWER_SQL = f"""
WITH t AS ({_TREATMENT_ROWS}),
h AS (SELECT *, 2 * (asin(sqrt(p)) - asin(sqrt(c_p))) AS h,
             CASE WHEN c_n + n > 0 THEN 2.0 * c_n * n / (c_n + n) END AS nh FROM t),
w AS (SELECT *, abs(h) * sqrt(nh / 2) - 1.959963984540054 AS zb FROM h)
SELECT experiment_id, variant_id, CAST(c_n AS BIGINT) AS n_control, CAST(n AS BIGINT) AS n_treatment,
       CASE WHEN c_n = 0 OR n = 0 OR p = c_p THEN 0.0
            ELSE round(100 * CASE WHEN zb > 0 THEN 1 - ({_normal_tail('abs(zb)')}) ELSE {_normal_tail('abs(zb)')} END, 2)
       END AS power
FROM w
"""

EXPERIMENT_RESULTS_V1_SQL = f"""
WITH ev AS (SELECT variant_id, user_id, {UTC_DATE.format(c='"timestamp"')} AS d, {ETYPE} AS t FROM exp_events
            WHERE variant_id IS NOT NULL AND {POST}),
g AS (SELECT variant_id, d, t, count(*) AS event_count, count(DISTINCT user_id) AS uu FROM ev GROUP BY 1, 2, 3
      HAVING count(DISTINCT user_id) >= 100),
pv AS (SELECT variant_id, sum(uu) AS users, sum(CASE WHEN t = 'conversion' THEN event_count ELSE 0 END) AS conversions
       FROM g GROUP BY 1),
rows AS (SELECT v.experiment_id, v.id AS variant_id, v.key AS variant_key, v.is_control,
                CAST(COALESCE(pv.users, 0) AS BIGINT) AS users, CAST(COALESCE(pv.conversions, 0) AS BIGINT) AS conversions
         FROM variants v LEFT JOIN pv ON pv.variant_id = v.id WHERE v.experiment_id IN (SELECT id FROM experiments)),
r2 AS (SELECT *, CASE WHEN users > 0 THEN conversions * 1.0 / users ELSE 0.0 END AS rate FROM rows),
ci AS (SELECT *, CASE WHEN users > 0 THEN (rate + 3.841458820694124 / (2 * users)) / (1 + 3.841458820694124 / users) END AS center,
              CASE WHEN users > 0 AND conversions <= users
                   THEN 1.959963984540054 * sqrt((rate * (1 - rate) + 3.841458820694124 / (4 * users)) / users)
                        / (1 + 3.841458820694124 / users) END AS margin
       FROM r2),
ctrl AS (SELECT experiment_id, arg_min(variant_id, variant_id) AS c_id, arg_min(rate, variant_id) AS c_rate,
                arg_min(conversions, variant_id) AS c_x, arg_min(users, variant_id) AS c_n FROM r2 WHERE is_control GROUP BY 1),
tot AS (SELECT experiment_id, sum(users) AS exp_users FROM r2 GROUP BY 1),
j AS (SELECT ci.*, c.c_id, c.c_rate, c.c_x, c.c_n, tot.exp_users,
             COALESCE(c.c_id IS NOT NULL AND ci.variant_id <> c.c_id AND c.c_rate > 0, false) AS treat
      FROM ci LEFT JOIN ctrl c USING (experiment_id) LEFT JOIN tot USING (experiment_id)),
z AS (SELECT *, CASE WHEN treat AND users > 0 AND c_n > 0 THEN (c_x + conversions) * 1.0 / (c_n + users) END AS pool FROM j),
zz AS (SELECT *, sqrt(pool * (1 - pool) * (1.0 / c_n + 1.0 / users)) AS se FROM z),
pv2 AS (SELECT *, CASE WHEN NOT treat THEN NULL WHEN users = 0 OR c_n = 0 OR se = 0 THEN 1.0
                       ELSE least(1.0, 2 * ({_normal_tail('abs((conversions * 1.0 / users - c_x * 1.0 / c_n) / se)')})) END
                  AS p_value
        FROM zz),
pw AS (SELECT *, CASE WHEN exp_users < 1000 THEN 0.2 WHEN exp_users < 5000 THEN 0.5 WHEN exp_users < 10000 THEN 0.8
                      ELSE 0.95 END AS power FROM pv2),
best AS (SELECT experiment_id, arg_max(variant_key, rate * 1e6 - variant_id) AS k FROM pw WHERE p_value < 0.05 GROUP BY 1)
SELECT pw.experiment_id, variant_id, variant_key, users, conversions, rate,
       CASE WHEN users >= 100 AND conversions <= users THEN greatest(0.0, center - margin) END AS ci_lower,
       CASE WHEN users >= 100 AND conversions <= users THEN least(1.0, center + margin) END AS ci_upper,
       CASE WHEN treat THEN round((rate - c_rate) / c_rate * 100, 2) END AS lift, p_value,
       CASE WHEN p_value IS NOT NULL THEN p_value < 0.05 END AS is_significant, power,
       CASE WHEN power < 0.8 THEN 'Continue experiment - insufficient statistical power'
            WHEN best.k IS NOT NULL
            THEN 'Deploy variant ' || chr(39) || best.k || chr(39) || ' - statistically significant improvement'
            ELSE 'No significant difference detected - consider stopping experiment' END AS recommendation
FROM pw LEFT JOIN best USING (experiment_id)
"""

TREATMENT_LIFT_VS_CONTROL_SQL = f"""
WITH ev AS (SELECT * FROM exp_events WHERE {UTC_DATE.format(c='"timestamp"')} >= DATE '2025-03-25' AND variant_id IS NOT NULL),
agg AS (SELECT experiment_id, variant_id, count(DISTINCT user_id) AS users,
               avg(CASE WHEN {ETYPE} = 'conversion' THEN 1.0 ELSE 0.0 END) AS rate FROM ev GROUP BY 1, 2),
rows AS (SELECT agg.*, v.name AS variant_name, v.is_control FROM agg JOIN variants v ON v.id = agg.variant_id),
ctrl AS (SELECT experiment_id, arg_min(rate, variant_id) AS c_rate, arg_min(users, variant_id) AS c_users FROM rows
         WHERE is_control GROUP BY 1)
SELECT r.experiment_id, x.name AS experiment_name, r.variant_id, r.variant_name, r.rate AS conversion_rate,
       c.c_rate AS control_rate, CAST(r.users AS BIGINT) AS users, CAST(c.c_users AS BIGINT) AS control_users,
       CASE WHEN c.c_rate > 0 THEN (r.rate - c.c_rate) / c.c_rate * 100 ELSE 0.0 END AS lift_percentage
FROM rows r JOIN ctrl c USING (experiment_id) LEFT JOIN experiments x ON x.id = r.experiment_id WHERE NOT r.is_control
"""

SOURCE_COUNTS_SQL = f"""
SELECT 'Events processed' AS metric, CAST(count(*) AS BIGINT) AS value FROM ({_CAPTURED_EVENTS})
UNION ALL SELECT 'Events stored', count(*) FROM exp_events
UNION ALL SELECT 'Assignments created', count(*) FROM assignments
"""

ROUTE_STREAM_RECORDS_SQL = f"""
WITH d AS ({ROUTE_DESTINATIONS_SQL}),
r AS (SELECT topic, kafka_partition, kafka_offset, json_extract_string(value, '$.id') AS record_id
      FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM stream_records)
      WHERE value IS NULL OR (json_valid(value) AND json_type(value) = 'OBJECT')),
c AS (SELECT topic, kafka_partition, kafka_offset, priority FROM ({CLASSIFY_RECORDS_SQL}))
SELECT d.topic, d.kafka_partition, d.kafka_offset, unnest(d.destinations) AS destination, r.record_id, d.data_type,
       c.priority
FROM d JOIN r USING (topic, kafka_partition, kafka_offset) JOIN c USING (topic, kafka_partition, kafka_offset)
"""

CLASSIFY_METADATA_SQL = f"""
WITH r AS ({_RECORDS}),
t AS (SELECT *, CASE WHEN list_contains(k, 'timestamp')
                     THEN TRY_CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ) END AS ts FROM r)
SELECT topic, kafka_partition, kafka_offset, list_contains(k, 'timestamp') AS has_timestamp,
       CASE WHEN NOT list_contains(k, 'timestamp') THEN NULL WHEN ts IS NULL THEN 'unknown'
            WHEN epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(ts) < 60000000 THEN 'very_recent'
            WHEN epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(ts) < 3600000000 THEN 'recent'
            WHEN epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(ts) < 86400000000 THEN 'today'
            ELSE 'older' END AS data_recency,
       list_contains(k, 'user_id') AS has_user_context, list_contains(k, 'experiment_id') AS has_experiment_context,
       CAST(length(COALESCE(value, '{{}}')) AS INTEGER) AS estimated_size, CAST(len(k) AS INTEGER) AS field_count,
       list_filter(k, lambda key: json_type(value, '$."' || key || '"') IN ('OBJECT', 'ARRAY')) AS nested_fields,
       len(list_filter(k, lambda key: json_type(value, '$."' || key || '"') IN ('OBJECT', 'ARRAY'))) > 0 AS has_nested_data
FROM t
"""

EXPLODE_METRICS_SQL = f"""
WITH c AS (SELECT topic, kafka_partition, kafka_offset FROM ({CLASSIFY_RECORDS_SQL}) WHERE data_type = 'analytics'),
r AS (SELECT r.*, json_extract(r.value, '$.metrics') AS mj FROM ({_RECORDS}) r JOIN c USING (topic, kafka_partition, kafka_offset)),
m AS (SELECT *, CASE WHEN mj IS NULL OR json_type(mj) <> 'OBJECT' OR len(json_keys(mj)) = 0
                     THEN CAST('{{"count": 1}}' AS JSON) ELSE mj END AS metrics,
             COALESCE(CAST(json_extract(value, '$.dimensions') AS VARCHAR), '{{}}') AS dimensions,
             TRY_CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ) AS ts
      FROM r WHERE mj IS NULL OR json_type(mj) = 'OBJECT'),
e AS (SELECT topic, kafka_partition, kafka_offset, unnest(json_keys(metrics)) AS metric_name, metrics, dimensions, ts FROM m),
v AS (SELECT *, json_type(metrics, '$."' || metric_name || '"') AS jt,
             TRY_CAST(json_extract_string(metrics, '$."' || metric_name || '"') AS DOUBLE) AS value FROM e),
bad AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM v WHERE jt NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT topic, kafka_partition, kafka_offset, metric_name, value, dimensions, timezone('UTC', ts) AS "timestamp"
FROM v WHERE (topic, kafka_partition, kafka_offset) NOT IN (SELECT * FROM bad)
"""

FUNNEL_ANY_ORDER_SQL = f"""
WITH q AS (SELECT experiment_id, variant_id, user_id, {ETYPE} AS t FROM exp_events WHERE variant_id IS NOT NULL AND {POST}),
u AS (SELECT experiment_id, variant_id, user_id, bool_or(t = 'exposure') AS s1, bool_or(t = 'click') AS s2,
             bool_or(t = 'conversion') AS s3 FROM q GROUP BY 1, 2, 3),
c AS (SELECT experiment_id, variant_id, count(*) FILTER (WHERE s1) AS r1, count(*) FILTER (WHERE s2) AS r2,
             count(*) FILTER (WHERE s3) AS r3 FROM u GROUP BY 1, 2),
s AS (SELECT experiment_id, variant_id, 1 AS step_order, 'exposure' AS step, r1 AS reached, r1 FROM c
      UNION ALL SELECT experiment_id, variant_id, 2, 'click', r2, r1 FROM c
      UNION ALL SELECT experiment_id, variant_id, 3, 'conversion', r3, r1 FROM c)
SELECT s.experiment_id, s.variant_id, v.key AS variant_key, CAST(step_order AS INTEGER) AS step_order, step,
       CAST(reached AS BIGINT) AS users_reached,
       CASE WHEN r1 > 0 THEN round(100.0 * reached / r1, 2) ELSE 0 END AS conversion_rate
FROM s LEFT JOIN variants v ON v.id = s.variant_id
"""

INDEX_EVENT_MEMORY_SQL = """
SELECT 'event_' || id || '_' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f') AS doc_id, id,
       experiment_id, user_id, event_type,
       concat_ws('. ', CASE WHEN event_type <> '' THEN 'Event: ' || event_type END,
                 CASE WHEN user_id <> '' THEN 'User: ' || user_id END,
                 CASE WHEN experiment_id IS NOT NULL THEN 'Experiment: ' || CAST(experiment_id AS VARCHAR) END,
                 CASE WHEN properties <> '' THEN 'Context: ' || properties END) AS description
FROM exp_events
"""

_REVENUE = r"""COALESCE(CASE WHEN regexp_full_match(json_extract_string(properties, '$.value'),
  '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(json_extract_string(properties, '$.value') AS DOUBLE) END, 0)"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT user_id, "timestamp" AS ts, id, {ETYPE} = 'conversion' AS converts, {_REVENUE} AS revenue,
    CASE WHEN json_type(properties, '$.source') = 'VARCHAR'
         THEN NULLIF(lower(trim(json_extract_string(properties, '$.source'))), '') END AS source FROM exp_events),
pairs AS (SELECT c.id AS cid, c.revenue, t.source,
    row_number() OVER (PARTITION BY c.id ORDER BY t.ts, t.id) AS pos, count(*) OVER (PARTITION BY c.id) AS n
  FROM e c JOIN e t ON t.user_id = c.user_id AND t.source IS NOT NULL AND (t.ts, t.id) <= (c.ts, c.id) WHERE c.converts),
credit AS (SELECT source, 0 AS touches, (pos = 1)::INT AS f, (pos = n)::INT AS l, 1.0::DOUBLE / n AS lin, revenue FROM pairs
  UNION ALL SELECT '(none)', 0, 1, 1, 1.0, revenue FROM e WHERE converts AND id NOT IN (SELECT cid FROM pairs)
  UNION ALL SELECT source, 1, 0, 0, 0.0, 0.0 FROM e WHERE source IS NOT NULL)
SELECT source, sum(touches)::BIGINT AS touches, sum(f)::BIGINT AS first_conversions, sum(l)::BIGINT AS last_conversions,
       sum(lin) AS linear_conversions, sum(f * revenue) AS first_revenue, sum(l * revenue) AS last_revenue,
       sum(lin * revenue) AS linear_revenue
FROM credit GROUP BY source
"""

REVENUE_IMPACT_SQL = f"""
WITH u AS (SELECT variant_id, user_id, sum({_REVENUE}) AS r FROM exp_events WHERE {POST} GROUP BY ALL),
s AS (SELECT variant_id, count(*) AS n, avg(r) AS m, var_samp(r) AS v FROM u WHERE variant_id IS NOT NULL GROUP BY 1),
c AS (SELECT experiment_id, min(id) AS cid FROM variants WHERE is_control GROUP BY 1),
d AS (SELECT v.experiment_id, v.id AS variant_id, t.n, t.m, k.m AS km,
             CASE WHEN t.n > 1 AND k.n > 1 THEN 1.959963984540054 * sqrt(t.v / t.n + k.v / k.n) END AS err
      FROM variants v JOIN c USING (experiment_id) JOIN s t ON t.variant_id = v.id JOIN s k ON k.variant_id = c.cid
      WHERE NOT v.is_control)
SELECT experiment_id, variant_id, n AS users, m AS revenue_per_user, km AS control_revenue_per_user, m - km AS difference,
       m - km - err AS ci_lower, m - km + err AS ci_upper, m - km - err > 0 OR m - km + err < 0 AS is_significant,
       (m - km) * n AS attributed_revenue
FROM d
"""

ROUTING_ANALYTICS_SQL = """
WITH d AS (SELECT *, (status = 'success')::INT AS ok FROM routing_log
  WHERE routed_at > TIMESTAMPTZ '2025-03-31 00:00:00+00' AND routed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'),
r AS (SELECT routing_id, count(*) AS n, COALESCE(avg(ok), 0) AS rate FROM d GROUP BY 1)
SELECT destination, count(*) AS deliveries, count(*) FILTER (ok = 1) AS successes, COALESCE(avg(ok), 0) AS success_rate,
       avg(response_ms) AS average_response_ms, (SELECT count(*) FROM r) AS total_routings,
       (SELECT avg(rate) FROM r) AS average_success_rate, (SELECT avg(n) FROM r) AS average_destinations
FROM d GROUP BY destination
"""

USER_LISTING_PAGE_SQL = """
SELECT user_id, email, name, is_active, created_at, row_number() OVER (ORDER BY created_at DESC, user_id) AS position,
       count(*) OVER () AS total, 2 AS page
FROM app_users WHERE is_active QUALIFY position BETWEEN 21 AND 40
"""

ANALYSIS_CONFIDENCE_SQL = f"""
WITH cur AS (SELECT * FROM past_experiments
  QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY created_at DESC, outcome) = 1),
near AS (SELECT e.experiment_id, count(*) AS n FROM experiment_embeddings e JOIN cur p
  ON len(p.embedding) = len(e.embedding) AND p.outcome IN ('success', 'failure', 'neutral')
  AND list_cosine_similarity(p.embedding::DOUBLE[], e.embedding::DOUBLE[]) >= 0.7 GROUP BY 1),
u AS (SELECT variant_id, count(DISTINCT user_id) AS n FROM exp_events WHERE {POST} GROUP BY 1),
c AS (SELECT experiment_id, min(id) AS cid FROM variants WHERE is_control GROUP BY 1),
x AS (SELECT v.experiment_id, v.id AS variant_id, COALESCE(t.n, 0) + COALESCE(k.n, 0) AS size, least(COALESCE(near.n, 0), 20) AS sim
  FROM variants v JOIN c USING (experiment_id) LEFT JOIN u t ON t.variant_id = v.id LEFT JOIN u k ON k.variant_id = c.cid
  LEFT JOIN near ON near.experiment_id = v.experiment_id WHERE NOT v.is_control),
p AS (SELECT *, round(least(0.99, greatest(0.05, size / 10000)), 3)::DOUBLE AS power FROM x)
SELECT experiment_id, variant_id, size AS sample_size_total, power AS statistical_power, sim AS similar_count,
  (CASE WHEN power > 0.8 THEN 0.3 WHEN power > 0.5 THEN 0.2 ELSE 0.1 END
   + CASE WHEN size > 5000 THEN 0.3 WHEN size > 1000 THEN 0.2 ELSE 0.1 END
   + CASE WHEN sim > 10 THEN 0.4 WHEN sim > 5 THEN 0.3 ELSE 0.2 END)::DOUBLE AS confidence
FROM p
"""

ORACLE_SQL: dict[str, str] = {
    "analysis_confidence": ANALYSIS_CONFIDENCE_SQL,
    "multi_touch_attribution": MULTI_TOUCH_ATTRIBUTION_SQL,
    "revenue_impact": REVENUE_IMPACT_SQL,
    "user_listing_page": USER_LISTING_PAGE_SQL,
    "variant_performance": VARIANT_PERFORMANCE_SQL,
    "variant_event_counts": VARIANT_EVENT_COUNTS_SQL,
    "event_type_distribution": EVENT_TYPE_DISTRIBUTION_SQL,
    "daily_event_trends": DAILY_EVENT_TRENDS_SQL,
    "hourly_breakdown": HOURLY_BREAKDOWN_SQL,
    "event_type_stats": EVENT_TYPE_STATS_SQL,
    "daily_score_stats": DAILY_SCORE_STATS_SQL,
    "daily_stats_direct": DAILY_STATS_SQL,
    "build_daily_stats": DAILY_STATS_SQL,
    "build_hourly_stats": HOURLY_STATS_SQL,
    "hourly_type_metrics": HOURLY_TYPE_METRICS_SQL,
    "daily_type_quantiles": DAILY_TYPE_QUANTILES_SQL,
    "build_user_experiment_stats": USER_EXPERIMENT_STATS_SQL,
    "user_journey_analysis": USER_JOURNEY_ANALYSIS_SQL,
    "assignments_enriched": ASSIGNMENTS_ENRICHED_SQL,
    "dashboard_overview": DASHBOARD_OVERVIEW_SQL,
    "realtime_metrics": REALTIME_METRICS_SQL,
    "top_experiments": TOP_EXPERIMENTS_SQL,
    "experiment_health": EXPERIMENT_HEALTH_SQL,
    "experiment_stats": EXPERIMENT_STATS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "platform_summary": PLATFORM_SUMMARY_SQL,
    "funnel_summary": FUNNEL_SUMMARY_SQL,
    "validate_batch_events": VALIDATE_BATCH_EVENTS_SQL,
    "table_stats": TABLE_STATS_SQL,
    "user_analytics": USER_ANALYTICS_SQL,
    "user_segment_analysis": USER_SEGMENT_ANALYSIS_SQL,
    "experiment_user_wide": EXPERIMENT_USER_WIDE_SQL,
    "user_profile_wide": USER_PROFILE_WIDE_SQL,
    "trend_analysis": TREND_ANALYSIS_SQL,
    "experiment_trend_history": EXPERIMENT_TREND_HISTORY_SQL,
    "experiment_details": EXPERIMENT_DETAILS_SQL,
    "event_listing_page": EVENT_LISTING_PAGE_SQL,
    "active_experiments": ACTIVE_EXPERIMENTS_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "tier_events": TIER_EVENTS_SQL,
    "retention_cleanup": RETENTION_CLEANUP_SQL,
    "cascade_delete_experiments": CASCADE_DELETE_EXPERIMENTS_SQL,
    "experiment_performance": EXPERIMENT_PERFORMANCE_SQL,
    "bucketed_event_counts": BUCKETED_EVENT_COUNTS_SQL,
    "storage_distribution": STORAGE_DISTRIBUTION_SQL,
    "user_journeys": USER_JOURNEYS_SQL,
    "user_timeline": USER_TIMELINE_SQL,
    "funnel_metrics": FUNNEL_METRICS_SQL,
    "filter_events_by_properties": FILTER_EVENTS_BY_PROPERTIES_SQL,
    "similar_experiments": SIMILAR_EXPERIMENTS_SQL,
    "similar_optimizations": SIMILAR_OPTIMIZATIONS_SQL,
    "outcome_prediction": OUTCOME_PREDICTION_SQL,
    "risk_flags": RISK_FLAGS_SQL,
    "confidence_scores": CONFIDENCE_SCORES_SQL,
    "expected_impact": EXPECTED_IMPACT_SQL,
    "experiment_stats_simple": EXPERIMENT_STATS_SIMPLE_SQL,
    "treatment_lift_vs_control": TREATMENT_LIFT_VS_CONTROL_SQL,
    "source_counts": SOURCE_COUNTS_SQL,
    "funnel_any_order": FUNNEL_ANY_ORDER_SQL,
    "index_event_memory": INDEX_EVENT_MEMORY_SQL,
}
