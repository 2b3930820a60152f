"""DuckDB statements that restate what the plan functions compute.

They serve as an independent check of the Spark jobs: each statement runs
over the landed tables registered as views under their own names
(``quote_messages``, ``markets``, ``listings``, ``tick_history``,
``indicator_responses``, ``countries``, ``indicator_codes``) and returns the
same rows as the job of the same name. The statements are written from the
meaning of each job, not from the Spark plans, and use DuckDB's JSON
functions instead of schema-driven parsing.
"""

# Ticks of the landed quote topic: one row per usable result element.
TICKS_CTE = """
rec AS (
    SELECT msg_id, any_value(value) AS raw FROM quote_messages GROUP BY msg_id
),
valid AS (
    SELECT msg_id, CASE WHEN json_valid(raw) THEN raw END AS value FROM rec
),
env AS (
    SELECT msg_id,
           CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.quoteResponse') = 'OBJECT'
                THEN json_extract(value, '$.quoteResponse') END AS qr
    FROM valid
),
arr AS (
    SELECT msg_id,
           CASE WHEN json_type(qr, '$.result') = 'ARRAY' THEN json_extract(qr, '$.result') END AS result
    FROM env
),
idx AS (
    SELECT msg_id, result, unnest(range(json_array_length(result)::BIGINT)) AS i
    FROM arr WHERE result IS NOT NULL
),
elems AS (
    SELECT msg_id, i::INTEGER AS pos, json_extract(result, '$[' || i || ']') AS q FROM idx
),
fields AS (
    SELECT msg_id, pos,
           json_extract_string(q, '$.symbol') AS symbol,
           CASE WHEN json_type(q, '$.regularMarketPrice') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(q, '$.regularMarketPrice') AS DOUBLE) END AS raw_price,
           CASE WHEN json_type(q, '$.regularMarketTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(q, '$.regularMarketTime') AS BIGINT) END AS raw_epoch,
           CASE WHEN json_type(q, '$.regularMarketVolume') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(q, '$.regularMarketVolume') AS BIGINT) END AS volume,
           CASE WHEN json_type(q, '$.regularMarketChangePercent') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(q, '$.regularMarketChangePercent') AS DOUBLE) END AS percent_change,
           json_extract_string(q, '$.exchangeTimezoneName') AS zone
    FROM elems
),
all_elements AS (
    SELECT msg_id, pos, symbol,
           CASE WHEN isfinite(raw_price) THEN raw_price END AS price,
           CASE WHEN raw_epoch BETWEEN -62135596800 AND 253402300799 THEN raw_epoch END AS epoch,
           percent_change, zone, volume
    FROM fields
),
ticks AS (
    SELECT msg_id, pos, symbol, price, epoch, to_timestamp(epoch) AS ts, percent_change, zone, volume
    FROM all_elements WHERE symbol IS NOT NULL AND epoch IS NOT NULL
)
"""

QUOTE_TICKS_SQL = "WITH " + TICKS_CTE + """
SELECT msg_id, pos, symbol, price, ts AS "timestamp", ts AS timestamp_utc, percent_change, zone
FROM ticks
"""

REJECTED_QUOTES_SQL = """
WITH rec AS (
    SELECT msg_id, any_value(value) AS raw FROM quote_messages GROUP BY msg_id
),
valid AS (
    SELECT msg_id, CASE WHEN json_valid(raw) THEN raw END AS value FROM rec
),
env AS (
    SELECT msg_id,
           coalesce(json_type(value) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.quoteResponse') = 'OBJECT'
                THEN json_extract(value, '$.quoteResponse') END AS qr
    FROM valid
),
arr AS (
    SELECT msg_id, is_object, qr,
           CASE WHEN json_type(qr, '$.result') = 'ARRAY' THEN json_extract(qr, '$.result') END AS result,
           CASE WHEN json_type(qr, '$.error') NOT IN ('NULL') THEN json_extract_string(qr, '$.error') END AS error
    FROM env
),
records AS (
    SELECT msg_id, -1 AS pos,
           CASE WHEN NOT is_object THEN 'unparsable'
                WHEN qr IS NULL THEN 'no_envelope'
                ELSE 'no_quotes' END AS reason,
           error
    FROM arr
    WHERE result IS NULL OR json_array_length(result) = 0
),
idx AS (
    SELECT msg_id, result, error, unnest(range(json_array_length(result)::BIGINT)) AS i
    FROM arr WHERE result IS NOT NULL
),
elems AS (
    SELECT msg_id, i::INTEGER AS pos, error, json_extract(result, '$[' || i || ']') AS q FROM idx
),
element_rows AS (
    SELECT msg_id, pos,
           CASE WHEN json_extract_string(q, '$.symbol') IS NULL THEN 'no_symbol'
                WHEN json_type(q, '$.regularMarketTime') NOT IN ('BIGINT', 'UBIGINT')
                     OR json_type(q, '$.regularMarketTime') IS NULL
                     OR TRY_CAST(json_extract(q, '$.regularMarketTime') AS BIGINT) IS NULL
                THEN 'no_time' END AS reason,
           error
    FROM elems
)
SELECT msg_id, pos, reason, error FROM records
UNION ALL
SELECT msg_id, pos, reason, error FROM element_rows WHERE reason IS NOT NULL
"""

# Windows of 300 s sliding by 60 s: five per tick, aligned to the epoch.
WINDOWS_CTE = """
windows AS (
    SELECT t.*, (floor(epoch / 60)::BIGINT - k) * 60 AS ws
    FROM ticks t, range(5) r(k)
),
stats AS (
    SELECT symbol, ws, avg(price) AS avg_price, stddev_samp(price) AS stddev_price
    FROM windows GROUP BY symbol, ws
)
"""

SLIDING_PRICE_STATS_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + """
SELECT symbol, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end,
       avg_price, stddev_price
FROM stats
"""

TICK_DEDUP_SQL = "WITH " + TICKS_CTE + """
SELECT symbol, ts AS "timestamp",
       arg_max_null(msg_id, (msg_id, pos)) AS msg_id,
       arg_max_null(pos, (msg_id, pos)) AS pos,
       arg_max_null(price, (msg_id, pos)) AS price,
       arg_max_null(ts, (msg_id, pos)) AS timestamp_utc,
       arg_max_null(percent_change, (msg_id, pos)) AS percent_change
FROM ticks GROUP BY symbol, ts
"""

_WINNERS_CTE = """
winners AS (
    SELECT symbol, epoch,
           arg_max_null(price, (msg_id, pos)) AS price,
           arg_max_null(percent_change, (msg_id, pos)) AS percent_change
    FROM ticks GROUP BY symbol, epoch
)
"""

_SCORED_SELECT = """
SELECT w.symbol, w.price, to_timestamp(w.epoch) AS "timestamp", to_timestamp(w.epoch) AS timestamp_utc,
       w.percent_change,
       coalesce(abs(CASE WHEN s.stddev_price <> 0 THEN (w.price - s.avg_price) / s.stddev_price END) >= 3,
                false) AS is_anomaly
FROM winners w
JOIN stats s ON s.symbol = w.symbol AND s.ws = floor(w.epoch / 60)::BIGINT * 60
"""

# Scored rows (last-window verdict) as a CTE named ``scored``.
SCORED_CTE = TICKS_CTE + "," + WINDOWS_CTE + "," + _WINNERS_CTE + ", scored AS (" + _SCORED_SELECT + ")"

QUOTE_ANOMALIES_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + "," + _WINNERS_CTE + _SCORED_SELECT

QUOTE_ANOMALIES_ANY_VERDICT_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + "," + _WINNERS_CTE + """
SELECT w.symbol, w.price, to_timestamp(w.epoch) AS "timestamp", to_timestamp(w.epoch) AS timestamp_utc,
       w.percent_change,
       coalesce(bool_or(abs(CASE WHEN s.stddev_price <> 0
                                 THEN (w.price - s.avg_price) / s.stddev_price END) >= 3), false)
           AS is_anomaly
FROM winners w, range(5) r(k)
JOIN stats s ON s.symbol = w.symbol AND s.ws = (floor(w.epoch / 60)::BIGINT - k) * 60
GROUP BY w.symbol, w.epoch, w.price, w.percent_change
"""

INDICATOR_ETL_SQL = """
WITH valid AS (
    SELECT request_id, country, indicator_code, status,
           CASE WHEN json_valid(body) THEN body END AS body
    FROM indicator_responses
),
accepted AS (
    SELECT request_id, country, indicator_code, json_extract(body, '$[1]') AS obs
    FROM valid
    WHERE status = 200 AND json_type(body) = 'ARRAY'
          AND json_array_length(body) > 1 AND json_type(body, '$[1]') = 'ARRAY'
),
idx AS (
    SELECT *, unnest(range(json_array_length(obs)::BIGINT)) AS i FROM accepted
),
rows AS (
    SELECT json_extract_string(obs, '$[' || i || '].date') AS date,
           CASE WHEN json_type(obs, '$[' || i || '].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obs, '$[' || i || '].value') AS DOUBLE) END AS value,
           country,
           CASE WHEN strpos(indicator_code, '.') > 0 THEN split_part(indicator_code, '.', 2) END AS indicator
    FROM idx
)
SELECT date, value, country, indicator FROM rows WHERE value IS NOT NULL AND NOT isnan(value)
"""

INDICATOR_COVERAGE_SQL = """
WITH valid AS (
    SELECT country, indicator_code, status, CASE WHEN json_valid(body) THEN body END AS body
    FROM indicator_responses
),
checked AS (
    SELECT country, indicator_code,
           coalesce(status = 200 AND json_type(body) = 'ARRAY'
                    AND json_array_length(body) > 1 AND json_type(body, '$[1]') = 'ARRAY', false)
               AS accepted
    FROM valid
),
counts AS (
    SELECT country, indicator_code, count(*) AS responses, count(*) FILTER (WHERE accepted) AS accepted
    FROM checked GROUP BY ALL
)
SELECT c.country_code AS country, i.indicator_code,
       coalesce(n.responses, 0) AS responses, coalesce(n.accepted, 0) AS accepted,
       CASE WHEN coalesce(n.accepted, 0) > 0 THEN 'ok'
            WHEN coalesce(n.responses, 0) > 0 THEN 'failed' ELSE 'missing' END AS outcome
FROM countries c CROSS JOIN indicator_codes i
LEFT JOIN counts n ON n.country = c.country_code AND n.indicator_code = i.indicator_code
"""

MARKET_SYMBOLS_SQL = """
WITH idx AS (
    SELECT symbol, min(name) AS market
    FROM (SELECT name, unnest(indices) AS symbol FROM markets) WHERE symbol IS NOT NULL
    GROUP BY symbol
),
lst AS (
    SELECT l.symbol, l.market FROM listings l JOIN markets m ON m.name = l.market
    WHERE l.symbol IS NOT NULL AND l.symbol NOT IN (SELECT symbol FROM idx)
),
syms AS (SELECT * FROM idx UNION ALL SELECT * FROM lst)
SELECT s.symbol, s.market, m.timezone, m.start_hour, m.end_hour
FROM syms s JOIN markets m ON m.name = s.market
"""

MARKET_SESSION_FILTER_SQL = "WITH " + TICKS_CTE + ", cal AS (" + MARKET_SYMBOLS_SQL + """),
local AS (
    SELECT t.msg_id, t.pos, t.symbol, c.market, t.ts, c.start_hour, c.end_hour,
           timezone(c.timezone, t.ts) AS local_time
    FROM ticks t JOIN cal c ON c.symbol = t.symbol
)
SELECT msg_id, pos, symbol, market, ts AS "timestamp", local_time
FROM local
WHERE start_hour <= end_hour
  AND hour(local_time) * 3600 + minute(local_time) * 60 + second(local_time)
      BETWEEN start_hour * 3600 AND end_hour * 3600
"""

TICK_PROJECT_SQL = "WITH " + TICKS_CTE + """
SELECT msg_id, pos, symbol, price, to_timestamp(epoch) AS "timestamp", to_timestamp(epoch) AS timestamp_utc,
       percent_change
FROM all_elements
"""

EPOCH_TO_TIMESTAMP_SQL = "WITH " + TICKS_CTE + """
SELECT msg_id, pos, raw_epoch AS epoch_seconds,
       CASE WHEN raw_epoch BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(raw_epoch) END
           AS "timestamp"
FROM fields
"""

TUMBLING_PRICE_STATS_SQL = "WITH " + TICKS_CTE + """
SELECT symbol, to_timestamp(floor(epoch / 300)::BIGINT * 300) AS window_start,
       to_timestamp(floor(epoch / 300)::BIGINT * 300 + 300) AS window_end,
       avg(price) AS avg_price, stddev_samp(price) AS stddev_price, count(*) AS ticks
FROM ticks GROUP BY symbol, floor(epoch / 300)::BIGINT
"""

TICK_WINDOW_JOIN_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + """
SELECT w.msg_id, w.pos, w.symbol, w.price, to_timestamp(w.epoch) AS timestamp_utc,
       to_timestamp(w.ws) AS window_start, to_timestamp(w.ws + 300) AS window_end,
       s.avg_price, s.stddev_price
FROM windows w JOIN stats s ON s.symbol = w.symbol AND s.ws = w.ws
"""

KEYED_UPSERT_SQL = "WITH " + SCORED_CTE + """
SELECT symbol, price, "timestamp", timestamp_utc, percent_change, is_anomaly FROM scored
UNION ALL
SELECT DISTINCT h.symbol, h.price, h."timestamp", h.timestamp_utc, h.percent_change, h.is_anomaly
FROM tick_history h
WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.symbol = h.symbol AND s."timestamp" = h."timestamp")
"""

LATEST_PRICE_PER_SYMBOL_SQL = "WITH merged AS (" + KEYED_UPSERT_SQL + """)
SELECT symbol, max("timestamp") AS "timestamp", arg_max_null(price, "timestamp") AS price,
       arg_max_null(percent_change, "timestamp") AS percent_change,
       arg_max_null(is_anomaly, "timestamp") AS is_anomaly
FROM merged GROUP BY symbol
"""

DAILY_ANOMALY_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT symbol, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, count(*) AS ticks,
       count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM scored GROUP BY ALL
"""

TICK_HISTORY_RECLOCK_SQL = """
SELECT symbol, price, "timestamp", "timestamp" AS timestamp_utc, percent_change, is_anomaly
FROM tick_history
"""

# Watermark each record sees when every record is its own micro-batch.
STREAM_LATE_DATA_SQL = "WITH " + TICKS_CTE + """,
record_max AS (SELECT msg_id, max(epoch) AS m FROM ticks GROUP BY msg_id),
marks AS (
    SELECT msg_id, max(m) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
    FROM record_max
),
lost AS (
    SELECT t.msg_id, t.pos, t.symbol, t.epoch, k.wm, count(*) AS dropped
    FROM ticks t JOIN marks k USING (msg_id), range(5) r(i)
    WHERE k.wm IS NOT NULL AND (floor(t.epoch / 60)::BIGINT - i) * 60 + 300 <= k.wm
    GROUP BY ALL
)
SELECT msg_id, pos, symbol, to_timestamp(epoch) AS timestamp_utc, to_timestamp(wm) AS watermark,
       dropped::INTEGER AS dropped_windows
FROM lost
"""

UNMAPPED_SYMBOLS_SQL = "WITH " + TICKS_CTE + ", cal AS (" + MARKET_SYMBOLS_SQL + """)
SELECT symbol, count(*) AS ticks, min(ts) AS first_seen, max(ts) AS last_seen
FROM ticks t WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.symbol = t.symbol)
GROUP BY symbol
"""

MARKET_SESSION_COUNTS_SQL = "WITH " + TICKS_CTE + ", cal AS (" + MARKET_SYMBOLS_SQL + """),
local AS (
    SELECT c.market, c.start_hour, c.end_hour, timezone(c.timezone, t.ts) AS local_time
    FROM ticks t JOIN cal c ON c.symbol = t.symbol
)
SELECT market, local_time::DATE AS local_date, count(*) AS ticks,
       count(*) FILTER (WHERE start_hour <= end_hour
                        AND hour(local_time) * 3600 + minute(local_time) * 60 + second(local_time)
                            BETWEEN start_hour * 3600 AND end_hour * 3600) AS in_session
FROM local GROUP BY ALL
"""

# Observations of accepted indicator responses, one row per array element.
OBSERVATIONS_CTE = """
valid AS (
    SELECT request_id, country, indicator_code, requested_at, status,
           CASE WHEN json_valid(body) THEN body END AS body
    FROM indicator_responses
),
checked AS (
    SELECT *, coalesce(status = 200 AND json_type(body) = 'ARRAY' AND json_array_length(body) > 1
                       AND json_type(body, '$[1]') = 'ARRAY', false) AS accepted
    FROM valid
),
idx AS (
    SELECT request_id, country, indicator_code, requested_at, json_extract(body, '$[1]') AS obs,
           unnest(range(json_array_length(json_extract(body, '$[1]'))::BIGINT)) AS i
    FROM checked WHERE accepted
),
observations AS (
    SELECT request_id, i::INTEGER AS obs_pos, country, indicator_code, requested_at,
           json_extract_string(obs, '$[' || i || '].date') AS date,
           CASE WHEN json_type(obs, '$[' || i || '].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obs, '$[' || i || '].value') AS DOUBLE) END AS value,
           json_extract_string(obs, '$[' || i || '].country.id') AS obs_country,
           CASE WHEN strpos(indicator_code, '.') > 0 THEN split_part(indicator_code, '.', 2) END AS indicator
    FROM idx
)
"""

INDICATOR_RESPONSE_CHECK_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT request_id, country, indicator_code, accepted FROM checked
"""

INDICATOR_PARSE_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT request_id, obs_pos, date, value, obs_country FROM observations
"""

INDICATOR_LABEL_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT request_id, obs_pos, date, value, country, indicator_code, indicator FROM observations
"""

INDICATOR_CLEAN_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT request_id, obs_pos, date, value, country, indicator FROM observations
WHERE value IS NOT NULL AND NOT isnan(value)
"""

INDICATOR_UNION_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT date, value, country, indicator FROM observations
"""

INDICATOR_REPEATABLE_LOAD_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT country, indicator_code, date,
       arg_max_null(indicator, (requested_at, request_id, obs_pos)) AS indicator,
       arg_max_null(value, (requested_at, request_id, obs_pos)) AS value,
       arg_max_null(request_id, (requested_at, request_id, obs_pos)) AS request_id
FROM observations WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY country, indicator_code, date
"""

INDICATOR_SHORT_NAME_SQL = """
SELECT indicator_code,
       CASE WHEN strpos(indicator_code, '.') > 0 THEN split_part(indicator_code, '.', 2) END AS short_name
FROM (SELECT indicator_code FROM indicator_codes UNION SELECT indicator_code FROM indicator_responses)
WHERE indicator_code IS NOT NULL
"""

SYMBOL_FEED_HEALTH_SQL = "WITH " + TICKS_CTE + """,
per_second AS (
    SELECT symbol, (ts AT TIME ZONE 'UTC')::DATE AS day, ts, count(*) AS n,
           count(*) FILTER (WHERE price IS NULL) AS null_prices
    FROM ticks GROUP BY ALL
)
SELECT symbol, day, sum(n)::BIGINT AS ticks, count(*) AS quote_seconds,
       (sum(n) - count(*))::BIGINT AS repeated_quotes, sum(null_prices)::BIGINT AS null_prices,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM per_second GROUP BY symbol, day
"""

REJECT_SUMMARY_SQL = """
WITH recs AS (
    SELECT msg_id, any_value(kafka_ts) AS kafka_ts FROM quote_messages GROUP BY msg_id
),
rejects AS (""" + REJECTED_QUOTES_SQL + """)
SELECT (r2.kafka_ts AT TIME ZONE 'UTC')::DATE AS arrival_day, r.reason,
       count(*) AS rejects, count(DISTINCT r.msg_id) AS records
FROM rejects r JOIN recs r2 USING (msg_id)
GROUP BY ALL
"""

# Ticks of known symbols inside their market's session, under the name ``ticks``
# so the window and scoring statements apply to them unchanged.
GATED_TICKS_CTE = (TICKS_CTE.replace("\nticks AS (", "\nall_ticks AS (")
                   + ", cal AS (" + MARKET_SYMBOLS_SQL + """),
ticks AS (
    SELECT t.* FROM all_ticks t JOIN cal c ON c.symbol = t.symbol
    WHERE c.start_hour <= c.end_hour
      AND hour(timezone(c.timezone, t.ts)) * 3600 + minute(timezone(c.timezone, t.ts)) * 60
          + second(timezone(c.timezone, t.ts)) BETWEEN c.start_hour * 3600 AND c.end_hour * 3600
)
""")

SESSION_QUOTE_ANOMALIES_SQL = "WITH " + GATED_TICKS_CTE + "," + WINDOWS_CTE + "," + _WINNERS_CTE + _SCORED_SELECT

_Z = "CASE WHEN s.stddev_price <> 0 THEN (w.price - s.avg_price) / s.stddev_price END"

PRICE_ZSCORE_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + f"""
SELECT w.msg_id, w.pos, to_timestamp(w.ws) AS window_start, {_Z} AS z_score
FROM windows w JOIN stats s ON s.symbol = w.symbol AND s.ws = w.ws
"""

ANOMALY_FLAG_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + f"""
SELECT w.msg_id, w.pos, to_timestamp(w.ws) AS window_start, {_Z} AS z_score,
       coalesce(abs({_Z}) >= 3, false) AS is_anomaly
FROM windows w JOIN stats s ON s.symbol = w.symbol AND s.ws = w.ws
"""

_MESSAGE = """'Anomaly detected: ' || symbol || ' at '
       || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
       || ' with price ' || coalesce(price::VARCHAR, 'None')"""

ALERT_MESSAGE_SQL = "WITH " + SCORED_CTE + f"""
SELECT symbol, "timestamp", {_MESSAGE} AS message FROM scored
"""

ANOMALY_ALERTS_SQL = "WITH " + SCORED_CTE + f"""
SELECT symbol, "timestamp", price, {_MESSAGE} AS message FROM scored WHERE is_anomaly
"""

BATCH_AUDIT_SQL = "WITH " + SCORED_CTE + """
SELECT date_diff('day', DATE '1970-01-01', ("timestamp" AT TIME ZONE 'UTC')::DATE)::BIGINT AS batch_id,
       count(*) AS rows, 'written' AS outcome
FROM scored GROUP BY 1
"""

INDICATOR_APPEND_SQL = "SELECT * FROM (" + INDICATOR_ETL_SQL + ") UNION ALL SELECT * FROM (" + INDICATOR_ETL_SQL + ")"

# Streams read to their end in one micro-batch: nothing is dropped as late, and
# windows close when the final watermark (greatest tick time minus 1 minute)
# passes their end.
QUOTE_STREAM_SOURCE_SQL = """
SELECT msg_id, any_value(kafka_partition) AS kafka_partition, any_value(kafka_offset) AS kafka_offset,
       any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
FROM quote_messages GROUP BY msg_id
"""

STREAM_QUOTE_TICKS_SQL = QUOTE_TICKS_SQL

STREAM_REJECTED_QUOTES_SQL = REJECTED_QUOTES_SQL

_FINAL_WM = "(SELECT max(epoch) - 60 FROM ticks)"

STREAM_SLIDING_STATS_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + f"""
SELECT symbol, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end,
       avg_price, stddev_price
FROM stats WHERE ws + 300 <= {_FINAL_WM}
"""

STREAM_ANOMALY_SCORES_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + f"""
SELECT w.msg_id, w.pos, w.symbol, w.price, to_timestamp(w.epoch) AS timestamp_utc,
       to_timestamp(w.ws) AS window_start, {_Z} AS z_score, coalesce(abs({_Z}) >= 3, false) AS is_anomaly
FROM windows w JOIN stats s ON s.symbol = w.symbol AND s.ws = w.ws
WHERE w.ws + 300 <= {_FINAL_WM}
"""

QUOTE_ANOMALIES_STREAM_SQL = "WITH " + SCORED_CTE + f"""
SELECT * FROM scored
WHERE floor(epoch_us(timestamp_utc) / 60000000)::BIGINT * 60 + 300 <= {_FINAL_WM}
"""

STREAM_ALERTS_SQL = "WITH " + SCORED_CTE + f"""
SELECT symbol, "timestamp", price, {_MESSAGE} AS message FROM scored
WHERE is_anomaly AND floor(epoch_us(timestamp_utc) / 60000000)::BIGINT * 60 + 300 <= {_FINAL_WM}
"""

STREAM_ANY_VERDICT_UPSERT_SQL = "WITH " + TICKS_CTE + "," + WINDOWS_CTE + "," + _WINNERS_CTE + f"""
SELECT w.symbol, w.price, to_timestamp(w.epoch) AS "timestamp", to_timestamp(w.epoch) AS timestamp_utc,
       w.percent_change, coalesce(bool_or(abs({_Z}) >= 3), false) AS is_anomaly
FROM winners w, range(5) r(k)
JOIN stats s ON s.symbol = w.symbol AND s.ws = (floor(w.epoch / 60)::BIGINT - k) * 60
WHERE s.ws + 300 <= {_FINAL_WM}
GROUP BY w.symbol, w.epoch, w.price, w.percent_change
"""

QUOTE_EXPLODE_SQL = "WITH " + TICKS_CTE + """
SELECT f.msg_id, f.pos,
       CASE WHEN json_type(e.q) = 'OBJECT' THEN struct_pack(
           symbol := f.symbol, regularMarketPrice := f.raw_price, regularMarketTime := f.raw_epoch,
           exchangeTimezoneName := f.zone, regularMarketChangePercent := f.percent_change) END AS quote
FROM fields f JOIN elems e USING (msg_id, pos)
"""

QUOTE_PARSE_SQL = "WITH " + TICKS_CTE + """,
element_structs AS (
    SELECT f.msg_id,
           list(CASE WHEN json_type(e.q) = 'OBJECT' THEN struct_pack(
                    symbol := f.symbol, regularMarketPrice := f.raw_price,
                    regularMarketTime := f.raw_epoch, exchangeTimezoneName := f.zone,
                    regularMarketChangePercent := f.percent_change) END ORDER BY f.pos) AS result
    FROM fields f JOIN elems e USING (msg_id, pos)
    GROUP BY f.msg_id
),
responses AS (
    SELECT r.msg_id, r.raw, env.qr,
           CASE WHEN json_type(env.qr, '$.result') = 'ARRAY'
                THEN coalesce(s.result, []) END AS result,
           CASE WHEN json_type(env.qr, '$.error') <> 'NULL'
                THEN json_extract_string(env.qr, '$.error') END AS error
    FROM rec r JOIN env USING (msg_id) LEFT JOIN element_structs s USING (msg_id)
)
SELECT msg_id,
       CASE WHEN raw IS NULL OR trim(raw) = '' THEN NULL
            ELSE struct_pack(quoteResponse := CASE WHEN qr IS NOT NULL
                                 THEN struct_pack(result := result, error := error) END) END
           AS envelope
FROM responses
"""

_DEDUPED_CTE = """
deduped AS (
    SELECT symbol, ts, arg_max_null(percent_change, (msg_id, pos)) AS change FROM ticks GROUP BY symbol, ts
)
"""

INDEX_RELATIVE_MOVES_SQL = "WITH " + TICKS_CTE + "," + _DEDUPED_CTE + ", cal AS (" + MARKET_SYMBOLS_SQL + """),
firsts AS (SELECT name, list_filter(indices, lambda x: x IS NOT NULL)[1] AS index_symbol FROM markets),
listed AS (SELECT unnest(indices) AS symbol FROM markets),
stocks AS (
    SELECT d.*, c.market, f.index_symbol
    FROM deduped d JOIN cal c ON c.symbol = d.symbol JOIN firsts f ON f.name = c.market
    WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.symbol = d.symbol)
),
matched AS (
    SELECT s.*, CASE WHEN s.ts - i.ts <= INTERVAL 5 MINUTE THEN i.ts END AS index_ts, i.change AS latest
    FROM stocks s ASOF LEFT JOIN (SELECT * FROM deduped WHERE change IS NOT NULL) i
         ON i.symbol = s.index_symbol AND s.ts >= i.ts
)
SELECT symbol, ts AS "timestamp", market, change AS percent_change, index_symbol, index_ts AS index_timestamp,
       CASE WHEN index_ts IS NOT NULL THEN latest END AS index_change,
       CASE WHEN index_ts IS NOT NULL THEN change - latest END AS excess_change
FROM matched
"""

FEED_OUTAGES_SQL = "WITH gated AS (" + MARKET_SESSION_FILTER_SQL + """),
span AS (SELECT min(kafka_ts) AS a, max(kafka_ts) AS b FROM quote_messages),
sessions AS (
    SELECT name AS market, start_hour, end_hour, unnest(generate_series(
        timezone(timezone, a)::DATE, timezone(timezone, b)::DATE, INTERVAL 1 DAY)) AS day
    FROM markets, span WHERE start_hour < end_hour
),
marks AS (
    SELECT market, day::DATE AS day, day + to_hours(start_hour) AS mark FROM sessions
    UNION SELECT market, day::DATE, day + to_hours(end_hour) FROM sessions
    UNION SELECT market, local_time::DATE, local_time FROM gated
),
gaps AS (
    SELECT market, mark AS outage_start, lead(mark) OVER (PARTITION BY market, day ORDER BY mark) AS outage_end
    FROM marks
)
SELECT * FROM gaps WHERE outage_end - outage_start > INTERVAL 5 MINUTE
"""

ANOMALY_SETTINGS_REPORT_SQL = "WITH " + TICKS_CTE + "," + _WINNERS_CTE + """,
sizes AS (SELECT unnest([5, 15, 30, 60])::INTEGER AS size),
minutes AS (SELECT DISTINCT symbol, floor(epoch / 60)::BIGINT AS m FROM winners),
stats AS (
    SELECT m.symbol, m.m, size, avg(price) AS mean,
           CASE WHEN min(price) < max(price) THEN stddev_samp(price) END AS deviation
    FROM minutes m, sizes JOIN ticks t
         ON t.symbol = m.symbol AND t.epoch >= m.m * 60 AND t.epoch < (m.m + size) * 60
    GROUP BY ALL
),
scores AS (
    SELECT size, abs((price - mean) / deviation) AS z
    FROM winners w JOIN stats s ON s.symbol = w.symbol AND s.m = floor(w.epoch / 60)::BIGINT
)
SELECT size AS window_minutes, threshold::INTEGER AS threshold, (SELECT count(*) FROM winners) AS quotes,
       (SELECT count(z) FROM scores s WHERE s.size = sizes.size) AS scored,
       (SELECT count(*) FROM scores s WHERE s.size = sizes.size AND z >= threshold) AS flagged
FROM sizes, (SELECT unnest([2, 3, 4]) AS threshold)
"""

POLLING_RUNS_SQL = "WITH " + TICKS_CTE + """,
times AS (SELECT DISTINCT symbol, epoch FROM ticks),
marked AS (SELECT *, epoch - lag(epoch) OVER (PARTITION BY symbol ORDER BY epoch) <= 300 AS follows FROM times),
runs AS (
    SELECT *, count(*) FILTER (WHERE follows IS NOT TRUE) OVER (PARTITION BY symbol ORDER BY epoch) AS run FROM marked
)
SELECT symbol, to_timestamp(min(epoch)) AS run_start, to_timestamp(max(epoch)) AS run_end, count(*) AS quotes,
       CASE WHEN count(*) > 1 THEN (max(epoch) - min(epoch)) / (count(*) - 1) END AS mean_interval
FROM runs GROUP BY symbol, run
"""

FEED_STALL_ALERTS_SQL = "WITH " + TICKS_CTE + ", cal AS (" + MARKET_SYMBOLS_SQL + """),
span AS (SELECT min(kafka_ts) AS a, max(kafka_ts) AS b FROM quote_messages),
days AS (
    SELECT name AS market, timezone(timezone, a) AS a, timezone(timezone, b) AS b, start_hour, end_hour,
           unnest(generate_series(timezone(timezone, a)::DATE, timezone(timezone, b)::DATE, INTERVAL 1 DAY)) AS day
    FROM markets, span WHERE start_hour < end_hour
),
parts AS (
    SELECT market, day, greatest(a, day + to_hours(start_hour)) AS opens, least(b, day + to_hours(end_hour)) AS closes
    FROM days
),
heard AS (
    SELECT DISTINCT c.market, timezone(c.timezone, m.kafka_ts) AS heard_at
    FROM ticks t JOIN quote_messages m USING (msg_id) JOIN cal c ON c.symbol = t.symbol
),
marks AS (
    SELECT market, day, opens AS mark FROM parts WHERE opens <= closes
    UNION SELECT market, day, closes FROM parts WHERE opens <= closes
    UNION SELECT p.market, day, heard_at FROM parts p JOIN heard h ON h.market = p.market AND heard_at BETWEEN opens AND closes
),
gaps AS (SELECT market, mark, lead(mark) OVER (PARTITION BY market, day ORDER BY mark) AS following FROM marks)
SELECT market, mark AS silent_since, mark + INTERVAL 5 MINUTE AS alert_at
FROM gaps WHERE following - mark > INTERVAL 5 MINUTE
"""

PRICE_BARS_SQL = "WITH " + SCORED_CTE + ", cal AS (" + MARKET_SYMBOLS_SQL + """),
volumes AS (
    SELECT symbol, ts AS "timestamp", arg_max_null(volume, (msg_id, pos)) AS volume FROM ticks GROUP BY symbol, ts
),
priced AS (
    SELECT s.*, v.volume, floor(epoch("timestamp") / 300)::BIGINT * 300 AS bar
    FROM scored s JOIN volumes v USING (symbol, "timestamp") WHERE price IS NOT NULL
)
SELECT p.symbol, any_value(c.market) AS market, to_timestamp(bar) AS bar_start,
       arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low, arg_max(price, "timestamp") AS close,
       arg_max(volume, "timestamp") AS volume, count(*) AS quotes, count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM priced p LEFT JOIN cal c ON c.symbol = p.symbol GROUP BY p.symbol, bar
"""

STORED_QUOTE_AUDIT_SQL = "WITH " + SCORED_CTE + """,
stored AS (SELECT DISTINCT * FROM tick_history)
SELECT coalesce(h.symbol, s.symbol) AS symbol, coalesce(h."timestamp", s."timestamp") AS "timestamp",
       CASE WHEN h.symbol IS NULL THEN 'not_stored' WHEN s.symbol IS NULL THEN 'not_landed' ELSE 'differs' END AS finding,
       h.price AS stored_price, s.price AS landed_price, h.percent_change AS stored_percent_change,
       s.percent_change AS landed_percent_change, h.is_anomaly AS stored_is_anomaly, s.is_anomaly AS landed_is_anomaly
FROM stored h FULL JOIN scored s ON h.symbol = s.symbol AND h."timestamp" = s."timestamp"
WHERE h.symbol IS NULL OR s.symbol IS NULL OR h.price IS DISTINCT FROM s.price
      OR h.percent_change IS DISTINCT FROM s.percent_change OR h.is_anomaly IS DISTINCT FROM s.is_anomaly
"""

COUNTRY_MACRO_PANEL_SQL = "WITH latest AS (" + INDICATOR_REPEATABLE_LOAD_SQL + """),
panel AS (
    SELECT country, date, max(value) FILTER (WHERE indicator_code = 'FP.CPI.TOTL.ZG') AS cpi,
           max(value) FILTER (WHERE indicator_code = 'NY.GDP.MKTP.CD') AS gdp,
           CASE WHEN regexp_full_match(date, '[0-9]{4}') THEN date::INTEGER END AS year
    FROM latest WHERE indicator_code IN ('FP.CPI.TOTL.ZG', 'NY.GDP.MKTP.CD') GROUP BY country, date
)
SELECT p.country, p.date, p.cpi, p.gdp, 100 * (p.gdp / nullif(q.gdp, 0) - 1) AS gdp_growth
FROM panel p LEFT JOIN panel q ON q.country = p.country AND q.year = p.year - 1
"""

ALL = {
    "quote_ticks": QUOTE_TICKS_SQL,
    "rejected_quotes": REJECTED_QUOTES_SQL,
    "sliding_price_stats": SLIDING_PRICE_STATS_SQL,
    "tick_dedup": TICK_DEDUP_SQL,
    "quote_anomalies": QUOTE_ANOMALIES_SQL,
    "quote_anomalies_any_verdict": QUOTE_ANOMALIES_ANY_VERDICT_SQL,
    "indicator_etl": INDICATOR_ETL_SQL,
    "indicator_coverage": INDICATOR_COVERAGE_SQL,
    "market_symbols": MARKET_SYMBOLS_SQL,
    "market_session_filter": MARKET_SESSION_FILTER_SQL,
    "tick_project": TICK_PROJECT_SQL,
    "epoch_to_timestamp": EPOCH_TO_TIMESTAMP_SQL,
    "tumbling_price_stats": TUMBLING_PRICE_STATS_SQL,
    "tick_window_join": TICK_WINDOW_JOIN_SQL,
    "stream_late_data": STREAM_LATE_DATA_SQL,
    "unmapped_symbols": UNMAPPED_SYMBOLS_SQL,
    "market_session_counts": MARKET_SESSION_COUNTS_SQL,
    "indicator_response_check": INDICATOR_RESPONSE_CHECK_SQL,
    "indicator_parse": INDICATOR_PARSE_SQL,
    "indicator_label": INDICATOR_LABEL_SQL,
    "indicator_clean": INDICATOR_CLEAN_SQL,
    "indicator_union": INDICATOR_UNION_SQL,
    "indicator_repeatable_load": INDICATOR_REPEATABLE_LOAD_SQL,
    "indicator_short_name": INDICATOR_SHORT_NAME_SQL,
    "symbol_feed_health": SYMBOL_FEED_HEALTH_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "session_quote_anomalies": SESSION_QUOTE_ANOMALIES_SQL,
    "price_zscore": PRICE_ZSCORE_SQL,
    "anomaly_flag": ANOMALY_FLAG_SQL,
    "indicator_append": INDICATOR_APPEND_SQL,
    "quote_stream_source": QUOTE_STREAM_SOURCE_SQL,
    "stream_quote_ticks": STREAM_QUOTE_TICKS_SQL,
    "stream_rejected_quotes": STREAM_REJECTED_QUOTES_SQL,
    "stream_sliding_stats": STREAM_SLIDING_STATS_SQL,
    "stream_anomaly_scores": STREAM_ANOMALY_SCORES_SQL,
    "quote_anomalies_stream": QUOTE_ANOMALIES_STREAM_SQL,
    "stream_alerts": STREAM_ALERTS_SQL,
    "stream_any_verdict_upsert": STREAM_ANY_VERDICT_UPSERT_SQL,
    "quote_explode": QUOTE_EXPLODE_SQL,
    "quote_parse": QUOTE_PARSE_SQL,
    "index_relative_moves": INDEX_RELATIVE_MOVES_SQL,
    "feed_outages": FEED_OUTAGES_SQL,
    "anomaly_settings_report": ANOMALY_SETTINGS_REPORT_SQL,
    "price_bars": PRICE_BARS_SQL,
    "polling_runs": POLLING_RUNS_SQL,
    "feed_stall_alerts": FEED_STALL_ALERTS_SQL,
    "country_macro_panel": COUNTRY_MACRO_PANEL_SQL,
}
