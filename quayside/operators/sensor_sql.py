"""Reference SQL (DuckDB dialect) stating what the sensor queries return.

Statements read the raw ``sensor_messages`` view. The body is parsed with DuckDB's
own JSON functions, member types are checked with ``json_type``, and ordered
per-device logic uses plain window functions over whole devices - an independent
form of the Spark operators.
"""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def _number(member: str) -> str:
    return (
        f"CASE WHEN json_type(obj, '$.{member}') IN {_NUMERIC} "
        f"THEN CAST(json_extract(obj, '$.{member}') AS DOUBLE) END"
    )


# One typed row per reading-topic message, with its position and broker time.
SENSOR_ROWS_CTES = f"""
msgs AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM sensor_messages WHERE topic = 'iot_data'
),
objs AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN (CASE WHEN json_type(v) = 'OBJECT' THEN v END) END AS obj
  FROM msgs
),
typed AS (
  SELECT "partition", "offset", broker_time, value, v, obj,
         CASE WHEN json_type(obj, '$.device_id') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN json_extract_string(obj, '$.device_id') END AS device_id,
         {_number('timestamp')} AS ts_s,
         {_number('temperature')} AS temperature,
         {_number('humidity')} AS humidity
  FROM objs
),
sensor_rows AS (
  SELECT *,
    CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
    CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
    CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day
  FROM (
    SELECT *, CASE WHEN ts_s > -62135596801 AND ts_s < 253402300800 THEN to_timestamp(trunc(ts_s)) END AS "timestamp"
    FROM typed
  )
),
readings AS (
  SELECT * FROM sensor_rows WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
)"""

_ROW_COLUMNS = 'device_id, "timestamp", temperature, humidity, year, month, day'

SENSOR_ROWS_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT {_ROW_COLUMNS} FROM sensor_rows"""

DEVICE_LATEST_READING_SQL = f"""
WITH {SENSOR_ROWS_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id
    ORDER BY "timestamp" DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS rn
  FROM readings
)
SELECT device_id, "timestamp", temperature, humidity FROM ranked WHERE rn = 1"""

_STATS = """count(*) AS readings,
  min(temperature) AS temp_min, avg(temperature) AS temp_avg, max(temperature) AS temp_max,
  min(humidity) AS hum_min, avg(humidity) AS hum_avg, max(humidity) AS hum_max"""

DEVICE_TIME_BUCKETS_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT device_id, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS bucket_start, {_STATS}
FROM readings GROUP BY 1, 2"""

DEVICE_SLIDING_BUCKETS_SQL = f"""
WITH {SENSOR_ROWS_CTES},
expanded AS (
  SELECT r.*, floor(epoch("timestamp") / 900) * 900 - k * 900 AS ws
  FROM readings r, (SELECT unnest(range(0, 4)) AS k) ks
)
SELECT device_id, to_timestamp(ws) AS window_start, {_STATS}
FROM expanded WHERE epoch("timestamp") >= ws AND epoch("timestamp") < ws + 3600
GROUP BY 1, 2"""

DEVICE_MOVING_AVERAGE_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT {_ROW_COLUMNS},
  avg(temperature) OVER w AS temp_avg_window, avg(humidity) OVER w AS hum_avg_window
FROM readings
WINDOW w AS (PARTITION BY device_id ORDER BY epoch("timestamp") RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)"""

_DISTINCT_TIMES = """
times AS (
  SELECT device_id, "timestamp", count(*) AS n,
         epoch("timestamp") - lag(epoch("timestamp")) OVER (PARTITION BY device_id ORDER BY "timestamp") AS gap
  FROM readings GROUP BY device_id, "timestamp"
)"""

DEVICE_REPORTING_HEALTH_SQL = f"""
WITH {SENSOR_ROWS_CTES}, {_DISTINCT_TIMES}
SELECT device_id, CAST(sum(n) AS BIGINT) AS readings, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_s, count(*) FILTER (WHERE gap > 3600) AS gaps
FROM times GROUP BY device_id"""

DEVICE_SESSIONS_SQL = f"""
WITH {SENSOR_ROWS_CTES}, {_DISTINCT_TIMES},
numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid
  FROM times
)
SELECT device_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(sum(n) AS BIGINT) AS readings, CAST(epoch(max("timestamp")) - epoch(min("timestamp")) AS BIGINT) AS duration_s
FROM numbered GROUP BY device_id, sid"""

STUCK_SENSOR_RUNS_SQL = f"""
WITH {SENSOR_ROWS_CTES},
per_time AS (
  SELECT device_id, "timestamp", count(*) AS n,
    CASE WHEN count(temperature) = count(*) AND count(humidity) = count(*)
          AND min(temperature) = max(temperature) AND min(humidity) = max(humidity) THEN min(temperature) END AS t,
    CASE WHEN count(temperature) = count(*) AND count(humidity) = count(*)
          AND min(temperature) = max(temperature) AND min(humidity) = max(humidity) THEN min(humidity) END AS h
  FROM readings GROUP BY device_id, "timestamp"
),
marked AS (
  SELECT *, CASE WHEN t IS NOT NULL AND (lag(t) OVER w IS NULL OR lag(t) OVER w <> t OR lag(h) OVER w <> h)
                 THEN 1 ELSE 0 END AS is_start
  FROM per_time WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp")
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY device_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS rid FROM marked
)
SELECT device_id, min("timestamp") AS run_start, max("timestamp") AS run_end, CAST(sum(n) AS BIGINT) AS readings,
       min(t) AS temperature, min(h) AS humidity
FROM numbered WHERE t IS NOT NULL
GROUP BY device_id, rid
HAVING epoch(max("timestamp")) - epoch(min("timestamp")) >= 3600"""

DEVICE_UPTIME_BY_DAY_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT device_id, year, month, day, count(*) AS readings,
       CAST(count(DISTINCT floor(epoch("timestamp") / 3600)) AS INTEGER) AS hours_reporting
FROM readings GROUP BY 1, 2, 3, 4"""

FLEET_DAILY_SUMMARY_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT year, month, day, count(*) AS messages, count(device_id) AS readings, count(DISTINCT device_id) AS devices,
       avg(temperature) FILTER (WHERE device_id IS NOT NULL) AS temp_avg,
       avg(humidity) FILTER (WHERE device_id IS NOT NULL) AS hum_avg,
       count(*) FILTER (WHERE device_id IS NOT NULL AND (temperature IS NULL OR humidity IS NULL)) AS incomplete
FROM sensor_rows WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3"""


def device_top_k_by_messages_sql(k: int = 10) -> str:
    return f"""
WITH {SENSOR_ROWS_CTES},
c AS (SELECT device_id, count(*) AS readings FROM readings GROUP BY device_id)
SELECT device_id, readings, CAST(row_number() OVER (ORDER BY readings DESC, device_id ASC) AS INTEGER) AS rank
FROM c ORDER BY readings DESC, device_id ASC LIMIT {k}"""


FLEET_HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(temperature) AS temp_avg, avg(humidity) AS hum_avg
FROM readings GROUP BY 1"""

DEVICE_TEMP_HUMIDITY_CORRELATION_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT device_id, count(*) AS pairs,
       CASE WHEN var_pop(temperature) = 0 OR var_pop(humidity) = 0 THEN NULL ELSE corr(temperature, humidity) END AS correlation
FROM readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY device_id HAVING count(*) >= 2"""

READING_OUTLIERS_SQL = f"""
WITH {SENSOR_ROWS_CTES},
s AS (SELECT device_id, avg(temperature) AS mean_temp, stddev_pop(temperature) AS std FROM readings GROUP BY device_id)
SELECT r.device_id, r."timestamp", r.temperature, r.humidity, s.mean_temp, (r.temperature - s.mean_temp) / s.std AS zscore
FROM readings r JOIN s USING (device_id)
WHERE r.temperature IS NOT NULL AND s.std > 0 AND abs(r.temperature - s.mean_temp) > 3 * s.std"""

_LAGGED = """
lagged AS (
  SELECT *, epoch_us(broker_time) / 1e6 - ts_s AS lag_s FROM readings
)"""

INGEST_LAG_BY_DEVICE_SQL = f"""
WITH {SENSOR_ROWS_CTES}, {_LAGGED}
SELECT device_id, count(*) AS messages, avg(lag_s) AS avg_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 60) AS late, count(*) FILTER (WHERE lag_s < 0) AS ahead
FROM lagged GROUP BY device_id"""

LATE_READINGS_SQL = f"""
WITH {SENSOR_ROWS_CTES}, {_LAGGED}
SELECT "partition", "offset", device_id, "timestamp", broker_time, lag_s FROM lagged WHERE lag_s > 3600"""

TOPIC_THROUGHPUT_BY_MINUTE_SQL = """
SELECT topic, "partition", to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute,
       count(*) AS messages, CAST(coalesce(sum(coalesce(octet_length(value), 0)), 0) AS BIGINT) AS value_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM sensor_messages GROUP BY 1, 2, 3"""

DUPLICATE_MESSAGES_SQL = """
SELECT decode(value) AS value, count(*) AS copies, min("timestamp") AS first_broker_time, max("timestamp") AS last_broker_time
FROM sensor_messages
WHERE topic = 'iot_data' AND value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2"""

READING_DEDUP_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT v AS value, {_ROW_COLUMNS}, min(broker_time) AS first_broker_time
FROM sensor_rows WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value, v, {_ROW_COLUMNS}"""

ARCHIVE_PARTITION_COUNTS_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT year, month, day, count(*) AS row_count, count(DISTINCT device_id) AS devices
FROM sensor_rows GROUP BY 1, 2, 3"""

# Rejection reasons of payload checks, first applicable reason wins.
PAYLOAD_QUARANTINE_SQL = f"""
WITH {SENSOR_ROWS_CTES},
kinds AS (
  SELECT *,
    json_type(obj, '$.device_id') AS device_kind,
    json_type(obj, '$.timestamp') AS ts_kind,
    json_type(obj, '$.temperature') AS temp_kind,
    json_type(obj, '$.humidity') AS hum_kind
  FROM sensor_rows
),
judged AS (
  SELECT "partition", "offset", v AS value,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
      WHEN obj IS NULL
        OR device_kind NOT IN ('VARCHAR', 'NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR ts_kind NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR temp_kind NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR hum_kind NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN 'malformed'
      WHEN device_id IS NULL THEN 'missing_device'
      WHEN "timestamp" IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM kinds
)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def archive_days_sql(first_day: str, last_day: str) -> str:
    """Typed rows whose UTC day lies in ``first_day`` to ``last_day``."""
    return f"""
WITH {SENSOR_ROWS_CTES}
SELECT {_ROW_COLUMNS} FROM sensor_rows
WHERE make_date(year, month, day) BETWEEN DATE '{first_day}' AND DATE '{last_day}'"""


SENSOR_TABLE_UPSERT_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT {_ROW_COLUMNS}, "partition", "offset" FROM sensor_rows"""

TEMPERATURE_ALERTS_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT device_id, "timestamp", temperature, humidity,
       CASE WHEN temperature > 35.0 THEN 'high' ELSE 'low' END AS alert
FROM readings WHERE temperature > 35.0 OR temperature < 10.0"""

STREAM_READING_DEDUP_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT DISTINCT v AS value, {_ROW_COLUMNS}
FROM sensor_rows WHERE value IS NOT NULL AND octet_length(value) > 0"""

STREAM_DEVICE_COUNTS_SQL = f"""
WITH {SENSOR_ROWS_CTES}
SELECT device_id, count(*) AS readings, max("timestamp") AS last_timestamp, avg(temperature) AS temp_avg
FROM readings GROUP BY device_id"""

# Silence alerts of a stream that receives the whole table in one batch: every gap
# over an hour closes as resumed, and a device whose last reading plus an hour lies
# before the final watermark (newest reading minus ten minutes) stays silent.
DEVICE_SILENCE_ALERTS_SQL = f"""
WITH {SENSOR_ROWS_CTES}, {_DISTINCT_TIMES},
final_watermark AS (SELECT max(epoch("timestamp")) - 600 AS w FROM readings),
last_seen AS (SELECT device_id, max("timestamp") AS last_ts FROM times GROUP BY device_id)
SELECT device_id, 'resumed' AS status, "timestamp" - to_seconds(CAST(gap AS BIGINT)) AS silent_since,
       "timestamp" AS resumed_at, CAST(gap AS BIGINT) AS silent_s
FROM times WHERE gap > 3600
UNION ALL
SELECT device_id, 'silent', last_ts, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS BIGINT)
FROM last_seen WHERE (SELECT w FROM final_watermark) > epoch(last_ts) + 3600"""

DEVICE_HUMIDITY_COMFORT_HOURS_SQL = f"""
WITH {SENSOR_ROWS_CTES},
hourly AS (
  SELECT device_id, floor(epoch("timestamp") / 3600) AS h, avg(temperature) AS t, avg(humidity) AS hu
  FROM readings GROUP BY 1, 2
)
SELECT device_id, CAST(to_timestamp(h * 3600) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS hours_reported,
       count(*) FILTER (WHERE t IS NOT NULL AND hu IS NOT NULL) AS hours_measured,
       count(*) FILTER (WHERE t BETWEEN 18 AND 24 AND hu BETWEEN 30 AND 60) AS comfort_hours,
       CASE WHEN count(*) FILTER (WHERE t IS NOT NULL AND hu IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE t BETWEEN 18 AND 24 AND hu BETWEEN 30 AND 60) AS DOUBLE)
                 / count(*) FILTER (WHERE t IS NOT NULL AND hu IS NOT NULL) END AS comfort_share
FROM hourly GROUP BY 1, 2"""

DEVICE_HOURLY_GAPFILL_SQL = f"""
WITH {SENSOR_ROWS_CTES},
hours AS (
  SELECT device_id, CAST(floor(epoch("timestamp") / 3600) AS BIGINT) AS h, count(*) AS n,
         avg(temperature) AS t, avg(humidity) AS u
  FROM readings GROUP BY 1, 2
),
spans AS (SELECT *, lead(h) OVER (PARTITION BY device_id ORDER BY h) AS nh FROM hours),
grid AS (SELECT device_id, unnest(range(h, CASE WHEN nh - h <= 48 THEN nh ELSE h + 1 END)) AS h FROM spans),
near AS (
  SELECT g.device_id, g.h,
    max(k.h) FILTER (WHERE k.h <= g.h AND k.t IS NOT NULL) AS t0, min(k.h) FILTER (WHERE k.h >= g.h AND k.t IS NOT NULL) AS t1,
    max(k.h) FILTER (WHERE k.h <= g.h AND k.u IS NOT NULL) AS u0, min(k.h) FILTER (WHERE k.h >= g.h AND k.u IS NOT NULL) AS u1
  FROM grid g JOIN hours k ON k.device_id = g.device_id GROUP BY 1, 2
)
SELECT x.device_id, to_timestamp(x.h * 3600) AS hour_start, coalesce(o.n, 0) AS readings,
  CASE WHEN t1 = t0 THEN a.t WHEN t1 - t0 <= 48 THEN a.t + (b.t - a.t) * (x.h - t0) / (t1 - t0) END AS temperature,
  CASE WHEN u1 = u0 THEN c.u WHEN u1 - u0 <= 48 THEN c.u + (d.u - c.u) * (x.h - u0) / (u1 - u0) END AS humidity
FROM near x
LEFT JOIN hours o ON o.device_id = x.device_id AND o.h = x.h
LEFT JOIN hours a ON a.device_id = x.device_id AND a.h = t0
LEFT JOIN hours b ON b.device_id = x.device_id AND b.h = t1
LEFT JOIN hours c ON c.device_id = x.device_id AND c.h = u0
LEFT JOIN hours d ON d.device_id = x.device_id AND d.h = u1"""

DEVICE_MAINTENANCE_REPORT_SQL = f"""
WITH health AS ({DEVICE_REPORTING_HEALTH_SQL}),
stuck AS (
  SELECT device_id, sum(epoch(run_end) - epoch(run_start)) AS s FROM ({STUCK_SENSOR_RUNS_SQL}) GROUP BY device_id
),
spikes AS (SELECT device_id, count(*) AS n FROM ({READING_OUTLIERS_SQL}) GROUP BY device_id),
lag AS ({INGEST_LAG_BY_DEVICE_SQL}),
partial AS (
  WITH {SENSOR_ROWS_CTES}
  SELECT device_id, count(*) FILTER (WHERE temperature IS NULL OR humidity IS NULL) AS n FROM readings GROUP BY device_id
)
SELECT device_id, h.readings, h.longest_gap_s, h.gaps, CAST(coalesce(s.s, 0) AS BIGINT) AS stuck_s,
       coalesce(k.n, 0) AS outliers, p.n AS incomplete, l.late
FROM health h LEFT JOIN stuck s USING (device_id) LEFT JOIN spikes k USING (device_id)
JOIN lag l USING (device_id) JOIN partial p USING (device_id)"""
