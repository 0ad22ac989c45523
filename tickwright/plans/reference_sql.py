"""Reference SQL (DuckDB) stating what the jobs return, used to test them.

Each statement reads the raw tables registered as views under their own names and derives
its answer independently of the Spark code: JSON validity from DuckDB's JSON types, CSV
fields from a regular-expression split, as-of matches from an ASOF join, and recursive
smoothing from a recursive CTE.  Floating-point results agree up to summation order.
"""

from __future__ import annotations

# Valid trades, one per distinct (partition, offset): a JSON object whose known fields have
# their types, with an integer event time.
VALID_TRADES = r"""
tm AS (SELECT DISTINCT "partition", "offset", timezone('UTC', received_at) AS received_at, value
       FROM trade_messages),
tx AS (SELECT *, try(decode(value)) AS t FROM tm),
ty AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
                      THEN t::JSON END AS j FROM tx),
tv AS (SELECT *, j IS NOT NULL
   AND coalesce(json_type(j, '$.exchange') IN ('VARCHAR', 'NULL'), true)
   AND coalesce(json_type(j, '$.base') IN ('VARCHAR', 'NULL'), true)
   AND coalesce(json_type(j, '$.quote') IN ('VARCHAR', 'NULL'), true)
   AND coalesce(json_type(j, '$.direction') IN ('VARCHAR', 'NULL'), true)
   AND coalesce(json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
   AND coalesce(json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
   AND coalesce(json_type(j, '$.priceUsd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
   AND coalesce(json_type(j, '$.price_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
   AND coalesce(json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false) AS is_valid
   FROM ty),
vt AS (SELECT "partition", "offset", received_at,
   json_extract_string(j, '$.exchange') AS exchange, json_extract_string(j, '$.base') AS base,
   json_extract_string(j, '$.quote') AS quote, json_extract_string(j, '$.direction') AS direction,
   CAST(json_extract(j, '$.price') AS DOUBLE) AS price,
   CAST(json_extract(j, '$.volume') AS DOUBLE) AS volume,
   epoch_ms(CAST(json_extract(j, '$.timestamp') AS BIGINT)) AS trade_time,
   coalesce(CAST(json_extract(j, '$.priceUsd') AS DOUBLE),
            CAST(json_extract(j, '$.price_usd') AS DOUBLE)) AS price_usd,
   value
   FROM tv WHERE is_valid)
"""

# Price ticks of distinct messages that are JSON objects, one per entry, with its position;
# usable ticks carry a finite price.
PRICE_TICKS = r"""
pm AS (SELECT DISTINCT "partition", "offset", timezone('UTC', received_at) AS received_at, value
       FROM price_messages),
px AS (SELECT *, try(decode(value)) AS t FROM pm),
pj AS (SELECT "partition", "offset", received_at,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t ELSE '{}' END
           AS t FROM px),
ticks AS (SELECT pj."partition", pj."offset",
   CAST(row_number() OVER (PARTITION BY pj."partition", pj."offset" ORDER BY e.id) - 1 AS INTEGER)
     AS pos,
   e.key AS base,
   CASE WHEN e.type = 'NULL' THEN NULL
        WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
        ELSE CAST(e.value AS VARCHAR) END AS price_text,
   pj.received_at AS tick_time
   FROM pj, json_each(pj.t) e),
usable AS (SELECT * FROM (SELECT *, TRY_CAST(price_text AS DOUBLE) AS price FROM ticks)
           WHERE price IS NOT NULL AND isfinite(price)),
tracked AS (SELECT asset_id FROM coin_assets WHERE tracked)
"""

# History rows of every stored snapshot day without a wrong-width line.
SNAPSHOT_ROWS = r"""
ml AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
              CAST(substr(file_name, 1, 10) AS DATE) AS day FROM market_csv_lines),
mc AS (SELECT *, line_no <> 1 AND trim(text) <> '' AS is_data,
              regexp_extract_all(',' || text, ',("[^"]*"|[^,]*)', 1) AS f FROM ml),
mq AS (SELECT *, list_transform(f, lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"')
                  AND ends_with(x, '"') THEN substr(x, 2, len(x) - 2) ELSE x END, '')) AS g
       FROM mc),
bad_days AS (SELECT DISTINCT day FROM mq WHERE is_data AND len(f) <> 8),
snap AS (SELECT day, file_name, line_no, g[1] AS exchange, g[2] AS base, g[3] AS quote,
   g[4] AS base_symbol, g[5] AS quote_symbol,
   CASE WHEN regexp_matches(g[6], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
        THEN CAST(CAST(trim(g[6]) AS FLOAT) AS DOUBLE) END AS volume_usd_24_hr,
   CASE WHEN regexp_matches(g[7], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
        THEN CAST(CAST(trim(g[7]) AS FLOAT) AS DOUBLE) END AS price_usd,
   CASE WHEN regexp_matches(g[8], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
        THEN CAST(CAST(trim(g[8]) AS FLOAT) AS DOUBLE) END AS volume_percent
   FROM mq WHERE is_data AND day NOT IN (SELECT day FROM bad_days))
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


ASSET_LIST_SQL = _with(VALID_TRADES) + "SELECT DISTINCT base FROM vt WHERE base IS NOT NULL"

TRADE_VOLUME_SQL = _with(VALID_TRADES) + """
SELECT base, date_trunc('minute', trade_time) AS window_start, count(*) AS trades,
  coalesce(sum(volume), 0) AS volume,
  coalesce(sum(CASE WHEN direction = 'buy' THEN volume END), 0) AS buy_volume,
  coalesce(sum(CASE WHEN direction = 'sell' THEN volume END), 0) AS sell_volume
FROM vt WHERE base IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TRADE_VOLUME_SQL = TRADE_VOLUME_SQL.replace("'minute'", "'hour'")

RECENT_TRADES_SQL = _with(VALID_TRADES) + """
SELECT base, direction, rank, "partition", "offset", trade_time, price, volume, price_usd FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY base, direction
      ORDER BY trade_time DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS rank
  FROM vt WHERE base IS NOT NULL AND direction IN ('buy', 'sell')) WHERE rank <= 10
"""

BUY_SELL_IMBALANCE_SQL = _with(VALID_TRADES) + """
SELECT base, hour_start, buy_usd, sell_usd,
  CASE WHEN buy_usd + sell_usd <> 0 THEN (buy_usd - sell_usd) / (buy_usd + sell_usd) END AS imbalance
FROM (SELECT base, date_trunc('hour', trade_time) AS hour_start,
  coalesce(sum(CASE WHEN direction = 'buy' THEN volume * price_usd END), 0) AS buy_usd,
  coalesce(sum(CASE WHEN direction = 'sell' THEN volume * price_usd END), 0) AS sell_usd
  FROM vt WHERE base IS NOT NULL GROUP BY 1, 2)
"""

CUMULATIVE_VOLUME_DELTA_SQL = _with(VALID_TRADES) + """
SELECT base, hour_start, delta,
  sum(delta) OVER (PARTITION BY base ORDER BY hour_start ROWS UNBOUNDED PRECEDING) AS cumulative_delta
FROM (SELECT base, date_trunc('hour', trade_time) AS hour_start,
  sum(CASE WHEN direction = 'buy' THEN coalesce(volume, 0)
           WHEN direction = 'sell' THEN -coalesce(volume, 0) ELSE 0 END) AS delta
  FROM vt WHERE base IS NOT NULL GROUP BY 1, 2)
"""

TRADE_OHLCV_SQL = _with(VALID_TRADES) + """
SELECT base, quote, date_trunc('hour', trade_time) AS window_start,
  first(price ORDER BY trade_time, "partition", "offset") AS open, max(price) AS high,
  min(price) AS low, last(price ORDER BY trade_time, "partition", "offset") AS close,
  count(*) AS trades, coalesce(sum(volume), 0) AS volume,
  sum(CASE WHEN volume > 0 THEN price * volume END) / sum(CASE WHEN volume > 0 THEN volume END)
    AS vwap
FROM vt WHERE base IS NOT NULL AND quote IS NOT NULL AND price > 0 GROUP BY 1, 2, 3
"""

ASSET_OVERVIEW_24H_SQL = _with(VALID_TRADES, """
w AS (SELECT * FROM vt WHERE base IS NOT NULL
      AND trade_time > (SELECT max(trade_time) FROM vt) - INTERVAL 24 HOURS
      AND trade_time <= (SELECT max(trade_time) FROM vt))""") + """
SELECT base, trades, volume_usd, first_usd, last_usd,
  CASE WHEN first_usd <> 0 THEN 100.0 * (last_usd - first_usd) / first_usd END AS change_pct,
  CASE WHEN buys + sells > 0 THEN buys / (buys + sells) END AS buy_share
FROM (SELECT base, count(*) AS trades, sum(volume * price_usd) AS volume_usd,
  first(price_usd ORDER BY trade_time, "partition", "offset") FILTER (price_usd IS NOT NULL)
    AS first_usd,
  last(price_usd ORDER BY trade_time, "partition", "offset") FILTER (price_usd IS NOT NULL)
    AS last_usd,
  count(*) FILTER (direction = 'buy') AS buys, count(*) FILTER (direction = 'sell') AS sells
  FROM w GROUP BY base)
"""

VOLUME_LEADERS_24H_SQL = _with(VALID_TRADES, """
w AS (SELECT * FROM vt WHERE base IS NOT NULL
      AND trade_time > (SELECT max(trade_time) FROM vt) - INTERVAL 24 HOURS
      AND trade_time <= (SELECT max(trade_time) FROM vt))""") + """
SELECT rank, base, trades, volume_usd FROM (
  SELECT CAST(row_number() OVER (ORDER BY volume_usd DESC NULLS LAST, base) AS INTEGER) AS rank,
    base, trades, volume_usd
  FROM (SELECT base, count(*) AS trades, sum(volume * price_usd) AS volume_usd FROM w
        GROUP BY base)) WHERE rank <= 10
"""

LATE_TRADE_REPORT_SQL = _with(VALID_TRADES) + """
SELECT "partition", "offset", base, trade_time, received_at, lag_ms FROM (
  SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(trade_time)) / 1000) AS BIGINT) AS lag_ms
  FROM vt) WHERE lag_ms > 60000
"""

TRADE_PAYLOAD_DEDUP_SQL = _with(VALID_TRADES) + """
SELECT first_copy."partition" AS "partition", first_copy."offset" AS "offset",
  first_copy.received_at AS received_at, base, trade_time, copies
FROM (SELECT value, min({'received_at': received_at, 'partition': "partition",
                         'offset': "offset"}) AS first_copy,
      count(*) AS copies, any_value(base) AS base, any_value(trade_time) AS trade_time
      FROM vt GROUP BY value)
"""

TRADES_WITH_ASSETS_SQL = _with(VALID_TRADES) + """
SELECT vt."partition", vt."offset", vt.base, a.symbol, a.name, a.rank, a.tracked
FROM vt LEFT JOIN coin_assets a ON vt.base = a.asset_id
"""

TRADE_PRICE_ASOF_SQL = _with(VALID_TRADES, PRICE_TICKS, """
last_tick AS (SELECT base, tick_time, arg_max(price, {'p': "partition", 'o': "offset", 'i': pos})
                AS price FROM usable GROUP BY base, tick_time)""") + """
SELECT t."partition", t."offset", t.base, t.trade_time, t.price_usd AS usd,
  l.price AS feed_price,
  CASE WHEN l.price <> 0 THEN 100.0 * (t.price_usd - l.price) / l.price END AS deviation_pct
FROM (SELECT * FROM vt WHERE base IS NOT NULL) t
ASOF LEFT JOIN last_tick l ON t.base = l.base AND t.trade_time >= l.tick_time
"""

TRADE_DIRECTION_STREAKS_SQL = _with(VALID_TRADES, """
s AS (SELECT *, CASE WHEN lag(direction) OVER w IS DISTINCT FROM direction THEN 1 ELSE 0 END
        AS starts
      FROM vt WHERE base IS NOT NULL AND direction IN ('buy', 'sell')
      WINDOW w AS (PARTITION BY base ORDER BY trade_time, "partition", "offset")),
r AS (SELECT *, sum(starts) OVER (PARTITION BY base ORDER BY trade_time, "partition", "offset"
                                  ROWS UNBOUNDED PRECEDING) AS run FROM s)""") + """
SELECT base, first("partition" ORDER BY trade_time, "partition", "offset") AS start_partition,
  first("offset" ORDER BY trade_time, "partition", "offset") AS start_offset,
  any_value(direction) AS direction, min(trade_time) AS start_time, max(trade_time) AS end_time,
  count(*) AS trades
FROM r GROUP BY base, run HAVING count(*) >= 10
"""

TRADE_PRICE_OUTLIERS_SQL = _with(VALID_TRADES) + """
SELECT "partition", "offset", base, trade_time, usd, median_usd, deviation_pct FROM (
  SELECT *, 100.0 * (usd - median_usd) / median_usd AS deviation_pct FROM (
    SELECT "partition", "offset", base, trade_time, price_usd AS usd,
      median(price_usd) OVER (PARTITION BY base, date_trunc('minute', trade_time)) AS median_usd
    FROM vt WHERE base IS NOT NULL AND price_usd > 0))
WHERE abs(deviation_pct) > 10
"""

VOLUME_SPIKES_HOURLY_SQL = _with(VALID_TRADES, """
h AS (SELECT base, date_trunc('hour', trade_time) AS hour_start,
        coalesce(sum(volume * price_usd), 0) AS volume_usd FROM vt WHERE base IS NOT NULL
      GROUP BY 1, 2),
s AS (SELECT *, min(hour_start) OVER (PARTITION BY base) AS first_hour,
   coalesce(sum(volume_usd) OVER w, 0) / 24.0 AS mean,
   coalesce(sum(volume_usd * volume_usd) OVER w, 0) / 24.0 AS mean_sq
   FROM h WINDOW w AS (PARTITION BY base ORDER BY hour_start
                       RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)),
z AS (SELECT *, sqrt(greatest(mean_sq - mean * mean, 0)) AS std FROM s
      WHERE hour_start - INTERVAL 24 HOURS >= first_hour)""") + """
SELECT base, hour_start, volume_usd, mean, std, (volume_usd - mean) / std AS z
FROM z WHERE std > 0 AND (volume_usd - mean) / std > 3
"""

HEAVY_HITTER_ASSETS_SQL = _with(VALID_TRADES) + """
SELECT day, base, trades FROM (
  SELECT CAST(trade_time AS DATE) AS day, base, count(*) AS trades,
    sum(count(*)) OVER (PARTITION BY CAST(trade_time AS DATE)) AS total
  FROM vt WHERE base IS NOT NULL GROUP BY 1, 2) WHERE trades >= 0.01 * total
"""

MESSAGE_RATE_SQL = """
SELECT window_start, window_end, messages,
  strftime(window_end, '%Y-%m-%d %H:%M:%S') || ', Messages per minute: ' || messages AS report
FROM (SELECT date_trunc('minute', received_at) AS window_start,
        date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS window_end, count(*) AS messages
      FROM (SELECT DISTINCT "partition", "offset", timezone('UTC', received_at) AS received_at
            FROM trade_messages) GROUP BY 1, 2)
"""

MESSAGE_RATE_CLOSED_SQL = MESSAGE_RATE_SQL + """
WHERE window_end <= (SELECT max(timezone('UTC', received_at)) FROM trade_messages)
                    - INTERVAL 1 MINUTE
"""

INGEST_QUALITY_HOURLY_SQL = _with(VALID_TRADES, """
raw_t AS (SELECT "partition", "offset", date_trunc('hour', timezone('UTC', received_at)) AS h,
            count(*) AS copies FROM trade_messages GROUP BY 1, 2, 3),
flag_t AS (SELECT r.*, v."offset" IS NOT NULL AS valid,
             coalesce(epoch_us(v.received_at) - epoch_us(v.trade_time) > 60000000, false) AS late
           FROM raw_t r LEFT JOIN vt v ON r."partition" = v."partition" AND r."offset" = v."offset"),
raw_p AS (SELECT "partition", "offset", date_trunc('hour', timezone('UTC', received_at)) AS h,
            count(*) AS copies, any_value(value) AS value FROM price_messages GROUP BY 1, 2, 3),
dec_p AS (SELECT *, try(decode(value)) AS t FROM raw_p),
flag_p AS (SELECT *, coalesce(CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END
                              = 'OBJECT', false) AS obj FROM dec_p)""") + """
SELECT 'trades' AS topic, h AS hour_start, sum(copies) AS rows, count(*) AS messages,
  sum(copies) - count(*) AS redelivered, count(*) FILTER (NOT valid) AS invalid,
  count(*) FILTER (late) AS late FROM flag_t GROUP BY h
UNION ALL
SELECT 'prices', h, sum(copies), count(*), sum(copies) - count(*), count(*) FILTER (NOT obj),
  CAST(NULL AS BIGINT) FROM flag_p GROUP BY h
"""

HOT_ROWS_LIVE_SQL = _with(VALID_TRADES) + """
SELECT "partition", "offset", base, direction, price, volume, trade_time AS timestamp,
  received_at AS written_at FROM vt
WHERE received_at <= (SELECT max(timezone('UTC', received_at)) FROM trade_messages)
  AND epoch_us((SELECT max(timezone('UTC', received_at)) FROM trade_messages))
      - epoch_us(received_at) < 3600000000
"""

RAW_MESSAGE_RETENTION_SQL = """
SELECT "partition", "offset", timezone('UTC', received_at) AS received_at, value
FROM trade_messages
WHERE timezone('UTC', received_at) > (SELECT max(timezone('UTC', received_at)) FROM trade_messages)
      - INTERVAL 24 HOURS
"""

TRADE_HISTORY_SQL = _with(VALID_TRADES) + """
SELECT "partition", "offset", exchange, base, quote, direction, price, volume, trade_time,
  CAST(trade_time AS DATE) AS trade_date, price_usd, received_at FROM vt
"""

TRADE_STREAM_DEDUP_SQL = """
SELECT DISTINCT "partition", "offset", timezone('UTC', received_at) AS received_at, value
FROM trade_messages
"""

FEED_PUBLISH_SQL = """
SELECT value FROM (
  SELECT value, try(decode(value)) AS t FROM (
    SELECT DISTINCT "partition", "offset", value FROM trade_messages))
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
  AND json_type(t::JSON, '$.exchange') = 'VARCHAR'
  AND json_extract_string(t::JSON, '$.exchange') = 'kopex'
"""

LATE_TRADE_SPLIT_SQL = _with(VALID_TRADES) + """
SELECT "partition", "offset", base, trade_time, received_at,
  (epoch_us(received_at) - epoch_us(trade_time)) / 1e6 AS lag_seconds FROM vt
WHERE (epoch_us(received_at) - epoch_us(trade_time)) / 1e6 > 600
"""

ROLLING_24H_VOLUME_SQL = _with(VALID_TRADES) + """
SELECT base, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS trades,
  coalesce(sum(volume * price_usd), 0) AS volume_usd
FROM (SELECT *, date_trunc('hour', trade_time) - to_hours(k) AS window_start
      FROM vt, range(24) r(k) WHERE base IS NOT NULL) GROUP BY 1, 2
"""

TRADING_SESSIONS_SQL = _with(VALID_TRADES, """
g AS (SELECT base, trade_time, volume,
  CASE WHEN lag(trade_time) OVER w IS NULL
         OR epoch_us(trade_time) - epoch_us(lag(trade_time) OVER w) >= 300000000 THEN 1 ELSE 0 END
    AS starts
  FROM vt WHERE base IS NOT NULL
  WINDOW w AS (PARTITION BY base ORDER BY trade_time, "partition", "offset")),
r AS (SELECT *, sum(starts) OVER (PARTITION BY base ORDER BY trade_time, starts DESC
                                  ROWS UNBOUNDED PRECEDING) AS run FROM g)""") + """
SELECT base, min(trade_time) AS session_start, max(trade_time) + INTERVAL 5 MINUTES AS session_end,
  count(*) AS trades, sum(volume) AS volume FROM r GROUP BY base, run
"""

LATEST_PRICES_SQL = _with(PRICE_TICKS) + """
SELECT base, arg_max(price, k) AS price, arg_max(price_text, k) AS price_text,
  arg_max(tick_time, k) AS tick_time
FROM (SELECT *, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos} AS k FROM usable)
GROUP BY base
"""

FEED_SELECTION_SQL = _with(PRICE_TICKS) + """
SELECT "partition", "offset", pos, base, price_text, tick_time FROM ticks
WHERE base IN (SELECT asset_id FROM tracked)
"""

PRICE_MOVEMENT_SQL = _with(PRICE_TICKS) + """
SELECT base, window_start, price, price - prev AS change,
  CASE WHEN prev <> 0 THEN 100.0 * (price - prev) / prev END AS change_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY base ORDER BY window_start) AS prev FROM (
  SELECT base, date_trunc('minute', tick_time) AS window_start,
    arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS price
  FROM usable GROUP BY 1, 2))
"""

PRICE_CHANGE_POINTS_SQL = _with(PRICE_TICKS) + """
SELECT "partition", "offset", pos, base, tick_time, price, prev_price FROM (
  SELECT *, lag(price) OVER (PARTITION BY base ORDER BY tick_time, "partition", "offset", pos)
    AS prev_price FROM usable)
WHERE prev_price IS NULL OR price <> prev_price
"""

PRICE_SPIKES_SQL = _with(PRICE_TICKS) + """
SELECT "partition", "offset", pos, base, tick_time, price, prev_price, jump_pct FROM (
  SELECT *, 100.0 * (price - prev_price) / prev_price AS jump_pct FROM (
    SELECT *, lag(price) OVER (PARTITION BY base ORDER BY tick_time, "partition", "offset", pos)
      AS prev_price FROM usable))
WHERE prev_price > 0 AND abs(jump_pct) > 5
"""

PRICE_FEED_GAPS_SQL = _with(PRICE_TICKS) + """
SELECT base, gap_start, tick_time AS gap_end, gap_seconds FROM (
  SELECT base, tick_time, lag(tick_time) OVER (PARTITION BY base ORDER BY tick_time) AS gap_start,
    (epoch_us(tick_time) - epoch_us(lag(tick_time) OVER (PARTITION BY base ORDER BY tick_time)))
      / 1e6 AS gap_seconds
  FROM (SELECT DISTINCT base, tick_time FROM ticks WHERE base IN (SELECT asset_id FROM tracked)))
WHERE gap_seconds > 300
"""

PRICE_GAP_FILLED_SERIES_SQL = _with(PRICE_TICKS, """
c AS (SELECT base, date_trunc('minute', tick_time) AS minute_start,
        arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS close
      FROM usable WHERE base IN (SELECT asset_id FROM tracked) GROUP BY 1, 2),
span AS (SELECT base, min(minute_start) AS lo, max(minute_start) AS hi FROM c GROUP BY base),
grid AS (SELECT base, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute_start
         FROM span)""") + """
SELECT g.base, g.minute_start,
  last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.base ORDER BY g.minute_start
                                         ROWS UNBOUNDED PRECEDING) AS price,
  c.close IS NULL AS filled
FROM grid g LEFT JOIN c ON g.base = c.base AND g.minute_start = c.minute_start
"""

REALIZED_VOLATILITY_DAILY_SQL = _with(PRICE_TICKS, """
c AS (SELECT base, date_trunc('minute', tick_time) AS minute_start,
        arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS close
      FROM usable WHERE price > 0 GROUP BY 1, 2),
r AS (SELECT base, CAST(minute_start AS DATE) AS day,
        ln(close / lag(close) OVER (PARTITION BY base, CAST(minute_start AS DATE)
                                    ORDER BY minute_start)) AS ret FROM c)""") + """
SELECT base, day, count(ret) AS returns, sqrt(sum(ret * ret)) AS volatility
FROM r WHERE ret IS NOT NULL GROUP BY base, day
"""

EWMA_PRICE_SQL = "WITH RECURSIVE " + ",".join(c.strip() for c in (PRICE_TICKS, """
c AS (SELECT base, date_trunc('minute', tick_time) AS minute_start,
        arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS close
      FROM usable GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY minute_start) AS rn FROM c),
e AS (SELECT base, minute_start, close, rn, close AS ewma FROM n WHERE rn = 1
      UNION ALL
      SELECT n.base, n.minute_start, n.close, n.rn, 0.1 * n.close + 0.9 * e.ewma
      FROM e JOIN n ON n.base = e.base AND n.rn = e.rn + 1)""")) + """
SELECT base, minute_start, close, ewma FROM e
"""

MOVING_AVERAGE_CROSSOVER_SQL = _with(PRICE_TICKS, """
c AS (SELECT base, date_trunc('hour', tick_time) AS hour_start,
        arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS close
      FROM usable GROUP BY 1, 2),
m AS (SELECT *,
  CASE WHEN count(*) OVER (PARTITION BY base ORDER BY hour_start ROWS 5 PRECEDING) = 6
    THEN avg(close) OVER (PARTITION BY base ORDER BY hour_start ROWS 5 PRECEDING) END AS sma_short,
  CASE WHEN count(*) OVER (PARTITION BY base ORDER BY hour_start ROWS 23 PRECEDING) = 24
    THEN avg(close) OVER (PARTITION BY base ORDER BY hour_start ROWS 23 PRECEDING) END AS sma_long
  FROM c),
d AS (SELECT *, sma_short - sma_long AS diff,
        lag(sma_short - sma_long) OVER (PARTITION BY base ORDER BY hour_start) AS prev_diff FROM m)""")\
    + """
SELECT base, hour_start, close, sma_short, sma_long,
  CASE WHEN prev_diff <= 0 AND diff > 0 THEN 'up' ELSE 'down' END AS signal
FROM d WHERE diff IS NOT NULL AND prev_diff IS NOT NULL
  AND ((prev_diff <= 0 AND diff > 0) OR (prev_diff >= 0 AND diff < 0))
"""

RSI_HOURLY_SQL = "WITH RECURSIVE " + ",".join(c.strip() for c in (PRICE_TICKS, """
c AS (SELECT base, date_trunc('hour', tick_time) AS hour_start,
        arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS close
      FROM usable GROUP BY 1, 2),
d AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY hour_start) - 1 AS i,
        close - lag(close) OVER (PARTITION BY base ORDER BY hour_start) AS diff FROM c),
g AS (SELECT *, greatest(diff, 0) AS gain, greatest(-diff, 0) AS loss FROM d),
seed AS (SELECT base, avg(gain) AS g0, avg(loss) AS l0 FROM g WHERE i BETWEEN 1 AND 14
         GROUP BY base HAVING count(*) = 14),
s AS (SELECT g.base, g.hour_start, g.close, g.i, seed.g0 AS ag, seed.l0 AS al
      FROM g JOIN seed ON g.base = seed.base WHERE g.i = 14
      UNION ALL
      SELECT g.base, g.hour_start, g.close, g.i, (s.ag * 13 + g.gain) / 14, (s.al * 13 + g.loss) / 14
      FROM s JOIN g ON g.base = s.base AND g.i = s.i + 1)""")) + """
SELECT base, hour_start, close,
  CASE WHEN al = 0 AND ag > 0 THEN 100.0 WHEN al = 0 AND ag = 0 THEN 50.0
       ELSE 100.0 - 100.0 / (1 + ag / al) END AS rsi
FROM s
"""

RETURN_CORRELATION_SQL = _with(PRICE_TICKS, """
c AS (SELECT base, date_trunc('hour', tick_time) AS hour_start,
        arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos}) AS close
      FROM usable WHERE price > 0 AND base IN (SELECT asset_id FROM tracked) GROUP BY 1, 2),
r AS (SELECT a.base, a.hour_start, ln(a.close / b.close) AS ret FROM c a JOIN c b
      ON a.base = b.base AND b.hour_start = a.hour_start - INTERVAL 1 HOUR),
ids AS (SELECT DISTINCT asset_id FROM tracked),
pairs AS (SELECT x.asset_id AS asset_a, y.asset_id AS asset_b FROM ids x JOIN ids y
          ON x.asset_id < y.asset_id),
j AS (SELECT p.asset_a, p.asset_b, ra.ret AS ra, rb.ret AS rb FROM pairs p
      JOIN r ra ON ra.base = p.asset_a JOIN r rb ON rb.base = p.asset_b
      AND rb.hour_start = ra.hour_start)""") + """
SELECT p.asset_a, p.asset_b, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 3 AND s.va > 0 AND s.vb > 0 THEN s.corr END AS correlation
FROM pairs p LEFT JOIN (SELECT asset_a, asset_b, count(*) AS n, corr(ra, rb) AS corr,
                          var_pop(ra) AS va, var_pop(rb) AS vb FROM j GROUP BY 1, 2) s
  ON p.asset_a = s.asset_a AND p.asset_b = s.asset_b
"""

TOP_MOVERS_24H_SQL = _with(PRICE_TICKS, """
asof_t AS (SELECT max(timezone('UTC', received_at)) AS now FROM price_messages),
m AS (SELECT base,
  arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos})
    FILTER (tick_time <= (SELECT now FROM asof_t)) AS now_price,
  arg_max(price, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos})
    FILTER (tick_time <= (SELECT now FROM asof_t) - INTERVAL 24 HOURS) AS then_price
  FROM usable GROUP BY base),
x AS (SELECT *, 100.0 * (now_price - then_price) / then_price AS change_pct FROM m
      WHERE now_price IS NOT NULL AND then_price IS NOT NULL AND then_price <> 0)""") + """
SELECT * FROM (
  SELECT 'gainer' AS side, CAST(row_number() OVER (ORDER BY change_pct DESC, base) AS INTEGER)
    AS rank, base, then_price, now_price, change_pct FROM x
  UNION ALL
  SELECT 'loser', CAST(row_number() OVER (ORDER BY change_pct ASC, base) AS INTEGER), base,
    then_price, now_price, change_pct FROM x) WHERE rank <= 5
"""

STALE_ASSETS_AS_OF_SQL = _with(PRICE_TICKS, """
asof_t AS (SELECT max(timezone('UTC', received_at)) AS now FROM price_messages),
l AS (SELECT base, max(tick_time) AS last_tick FROM usable
      WHERE tick_time <= (SELECT now FROM asof_t) GROUP BY base)""") + """
SELECT asset_id, last_tick, age_seconds FROM (
  SELECT a.asset_id, l.last_tick,
    (epoch_us((SELECT now FROM asof_t)) - epoch_us(l.last_tick)) / 1e6 AS age_seconds
  FROM coin_assets a LEFT JOIN l ON a.asset_id = l.base WHERE a.tracked)
WHERE last_tick IS NULL OR age_seconds > 300
"""

PRICE_HISTORY_SQL = _with(PRICE_TICKS) + """
SELECT "partition", "offset", pos, base, price_text,
  CASE WHEN isfinite(TRY_CAST(price_text AS DOUBLE)) THEN TRY_CAST(price_text AS DOUBLE) END
    AS price, tick_time FROM ticks
"""

PRICE_VS_SNAPSHOT_PRICE_SQL = _with(PRICE_TICKS, SNAPSHOT_ROWS, """
sp AS (SELECT day, base, CAST(day AS TIMESTAMP) AS at,
         CASE WHEN sum(volume_usd_24_hr) <> 0
              THEN sum(volume_usd_24_hr * price_usd) / sum(volume_usd_24_hr) END AS snapshot_price
       FROM snap WHERE volume_usd_24_hr IS NOT NULL AND price_usd IS NOT NULL
       AND base IS NOT NULL GROUP BY day, base),
last_tick AS (SELECT base, tick_time, arg_max(price, {'p': "partition", 'o': "offset", 'i': pos})
                AS price FROM usable GROUP BY base, tick_time)""") + """
SELECT s.day, s.base, s.snapshot_price, l.price AS feed_price,
  CASE WHEN l.price <> 0 THEN 100.0 * (s.snapshot_price - l.price) / l.price END AS deviation_pct
FROM (SELECT * FROM sp WHERE snapshot_price IS NOT NULL) s
ASOF LEFT JOIN last_tick l ON s.base = l.base AND s.at > l.tick_time
"""

CROSS_EXCHANGE_SPREAD_SQL = _with(SNAPSHOT_ROWS) + """
SELECT day, base, quote, exchanges, min_price, max_price,
  100.0 * (max_price - min_price) / min_price AS spread_pct FROM (
  SELECT day, base, quote, count(DISTINCT exchange) AS exchanges, min(price_usd) AS min_price,
    max(price_usd) AS max_price FROM snap WHERE price_usd > 0 GROUP BY 1, 2, 3)
WHERE exchanges >= 2
"""

EXCHANGE_MARKET_SHARE_SQL = _with(SNAPSHOT_ROWS) + """
SELECT day, exchange, volume_usd,
  CASE WHEN sum(volume_usd) OVER (PARTITION BY day) <> 0
       THEN 100.0 * volume_usd / sum(volume_usd) OVER (PARTITION BY day) END AS share_pct,
  CAST(row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC NULLS LAST,
                          exchange ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT day, exchange, sum(volume_usd_24_hr) AS volume_usd FROM snap GROUP BY 1, 2)
"""

EXCHANGE_VOLUME_TREND_SQL = _with(SNAPSHOT_ROWS) + """
SELECT exchange, base, day, volume_usd, prev_volume_usd,
  CASE WHEN prev_volume_usd <> 0 THEN 100.0 * (volume_usd - prev_volume_usd) / prev_volume_usd END
    AS change_pct FROM (
  SELECT *, lag(volume_usd) OVER (PARTITION BY exchange, base ORDER BY day) AS prev_volume_usd
  FROM (SELECT exchange, base, day, sum(volume_usd_24_hr) AS volume_usd FROM snap GROUP BY 1, 2, 3))
"""

VOLUME_PERCENT_CHECK_SQL = _with(SNAPSHOT_ROWS, """
s AS (SELECT *, CASE WHEN sum(volume_usd_24_hr) OVER (PARTITION BY day, base) <> 0
        THEN 100.0 * volume_usd_24_hr / sum(volume_usd_24_hr) OVER (PARTITION BY day, base) END
        AS computed FROM snap)""") + """
SELECT day, base, count(*) AS rows, sum(volume_percent) AS reported_pct,
  count(*) FILTER (volume_percent IS NOT NULL AND computed IS NOT NULL
                   AND abs(volume_percent - computed) > 0.01) AS mismatched
FROM s GROUP BY day, base
"""

MARKET_LISTING_CHANGES_SQL = _with(SNAPSHOT_ROWS, """
mk AS (SELECT DISTINCT day, exchange, base, quote FROM snap),
days AS (SELECT DISTINCT day FROM snap)""") + """
SELECT d.day, m.exchange, m.base, m.quote, 'listed' AS change
FROM days d JOIN mk m ON m.day = d.day
WHERE d.day - 1 IN (SELECT day FROM days) AND NOT EXISTS (
  SELECT 1 FROM mk p WHERE p.day = d.day - 1 AND p.exchange IS NOT DISTINCT FROM m.exchange
  AND p.base IS NOT DISTINCT FROM m.base AND p.quote IS NOT DISTINCT FROM m.quote)
UNION ALL
SELECT d.day, p.exchange, p.base, p.quote, 'delisted'
FROM days d JOIN mk p ON p.day = d.day - 1
WHERE NOT EXISTS (
  SELECT 1 FROM mk m WHERE m.day = d.day AND p.exchange IS NOT DISTINCT FROM m.exchange
  AND p.base IS NOT DISTINCT FROM m.base AND p.quote IS NOT DISTINCT FROM m.quote)
"""

TOP_EXCHANGES_PER_ASSET_SQL = _with(SNAPSHOT_ROWS) + """
SELECT day, base, rank, exchange, volume_usd FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, base ORDER BY volume_usd DESC NULLS LAST,
                                    exchange ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT day, base, exchange, sum(volume_usd_24_hr) AS volume_usd FROM snap
        GROUP BY 1, 2, 3)) WHERE rank <= 3
"""

QUOTE_CURRENCY_MIX_SQL = _with(SNAPSHOT_ROWS) + """
SELECT day, base, quote, volume_usd,
  CASE WHEN sum(volume_usd) OVER (PARTITION BY day, base) <> 0
       THEN 100.0 * volume_usd / sum(volume_usd) OVER (PARTITION BY day, base) END AS share_pct
FROM (SELECT day, base, quote, sum(volume_usd_24_hr) AS volume_usd FROM snap GROUP BY 1, 2, 3)
"""

MARKET_DOMINANCE_DAILY_SQL = _with(SNAPSHOT_ROWS) + """
SELECT day, base, volume_usd,
  CASE WHEN sum(volume_usd) OVER (PARTITION BY day) <> 0
       THEN 100.0 * volume_usd / sum(volume_usd) OVER (PARTITION BY day) END AS dominance_pct
FROM (SELECT day, base, sum(volume_usd_24_hr) AS volume_usd FROM snap GROUP BY 1, 2)
"""

EXCHANGE_SUMMARY_SQL = _with(SNAPSHOT_ROWS) + """
SELECT base, exchange, count(*) AS pairs, sum(volume_usd_24_hr) AS volume_usd,
  CASE WHEN sum(volume_usd_24_hr) FILTER (price_usd IS NOT NULL) <> 0 THEN
    sum(volume_usd_24_hr * price_usd) / sum(volume_usd_24_hr) FILTER (price_usd IS NOT NULL)
  END AS price_usd
FROM snap WHERE day = (SELECT max(CAST(substr(file_name, 1, 10) AS DATE)) FROM market_csv_lines)
GROUP BY base, exchange
"""

MARKET_CSV_VALIDATION_SQL = _with(SNAPSHOT_ROWS, """
pf AS (SELECT file_name, day,
  count(*) FILTER (is_data) AS data_lines,
  count(*) FILTER (line_no <> 1 AND trim(text) = '') AS blank_lines,
  count(*) FILTER (is_data AND len(f) <> 8) AS wrong_width,
  count(*) FILTER (is_data AND len(f) = 8 AND (
    NOT coalesce(regexp_matches(g[6], '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'), false)
    OR NOT coalesce(regexp_matches(g[7], '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'), false)
    OR NOT coalesce(regexp_matches(g[8], '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'), false)))
    AS bad_measure
  FROM mq GROUP BY file_name, day)""") + """
SELECT file_name, day AS snapshot_day, data_lines, blank_lines, wrong_width, bad_measure,
  max(wrong_width) OVER (PARTITION BY day) > 0 AS day_rejected FROM pf
"""

MARKET_FETCH_STATUS_SQL = """
WITH r AS (SELECT DISTINCT asset, status, body, timezone('UTC', fetched_at) AS fetched_at
           FROM market_responses),
o AS (SELECT *, CAST(fetched_at AS DATE) AS fetch_day,
        coalesce(status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 AND json_type(body::JSON, '$.data') = 'ARRAY', false) AS ok FROM r)
SELECT fetch_day, asset, count(*) AS attempts,
  CAST(arg_max(status, {'t': fetched_at, 'ok': CASE WHEN status = 200 THEN 1 ELSE 0 END})
       AS INTEGER) AS last_status,
  bool_or(ok) AS ok,
  CAST(arg_max(json_array_length(body::JSON, '$.data'), fetched_at) FILTER (ok) AS BIGINT)
    AS markets
FROM o GROUP BY fetch_day, asset
"""

SNAPSHOT_RETENTION_SQL = """
SELECT file_name, line_no, line FROM market_csv_lines
WHERE CAST(substr(file_name, 1, 10) AS DATE) >
      (SELECT max(CAST(substr(file_name, 1, 10) AS DATE)) FROM market_csv_lines) - 7
"""

CONVERSION_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + ",".join(c.strip() for c in (SNAPSHOT_ROWS, """
dsnap AS (SELECT * FROM snap WHERE day = (SELECT max(day) FROM snap)),
e0 AS (SELECT DISTINCT base AS a, quote AS b FROM dsnap
       WHERE base IS NOT NULL AND quote IS NOT NULL),
nodes AS (SELECT base AS n FROM dsnap WHERE base IS NOT NULL
          UNION SELECT quote FROM dsnap WHERE quote IS NOT NULL),
e AS (SELECT a, b FROM e0 UNION SELECT b, a FROM e0 UNION SELECT n, n FROM nodes),
reach(node, other) AS (SELECT a, a FROM e UNION SELECT reach.node, e.b FROM reach
                       JOIN e ON reach.other = e.a),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)""")) + """
SELECT node AS asset, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

TRADE_VS_SNAPSHOT_VOLUME_SQL = _with(VALID_TRADES, SNAPSHOT_ROWS, """
d AS (SELECT max(CAST(substr(file_name, 1, 10) AS DATE)) AS day FROM market_csv_lines),
s AS (SELECT base, sum(volume_usd_24_hr) AS snapshot_usd FROM snap
      WHERE day = (SELECT day FROM d) AND exchange = 'kopex' AND base IS NOT NULL GROUP BY base),
t AS (SELECT base, sum(volume * price_usd) AS trade_usd FROM vt
      WHERE exchange = 'kopex' AND base IS NOT NULL
      AND trade_time >= CAST((SELECT day FROM d) - 1 AS TIMESTAMP)
      AND trade_time < CAST((SELECT day FROM d) AS TIMESTAMP) GROUP BY base)""") + """
SELECT coalesce(s.base, t.base) AS base, s.snapshot_usd, t.trade_usd,
  CASE WHEN s.snapshot_usd <> 0 THEN t.trade_usd / s.snapshot_usd END AS ratio
FROM s FULL OUTER JOIN t ON s.base = t.base
"""

TRACKED_MARKET_FETCH_SQL = """
WITH r AS (SELECT asset, status, body, timezone('UTC', fetched_at) AS seen FROM market_responses),
f AS (SELECT *, row_number() OVER (PARTITION BY CAST(seen AS DATE), asset
        ORDER BY seen, status, body NULLS FIRST) AS n FROM r),
ok AS (SELECT CAST(seen AS DATE) AS day, body::JSON AS j FROM f
       WHERE n = 1 AND asset IN (SELECT asset_id FROM coin_assets WHERE tracked) AND status = 200
       AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.data') = 'ARRAY'),
m AS (SELECT day, unnest(json_extract(j, '$.data[*]')) AS e FROM ok)
SELECT strftime(day + 1, '%Y-%m-%d') || '_markets.csv' AS file_key, e->>'$.exchange' AS exchange,
  e->>'$.base' AS base, e->>'$.quote' AS quote, e->>'$.baseSymbol' AS base_symbol, e->>'$.quoteSymbol' AS quote_symbol,
  e->>'$.volumeUsd24Hr' AS volume_usd_24_hr, e->>'$.priceUsd' AS price_usd, e->>'$.volumePercent' AS volume_percent
FROM m
"""

ASSET_DAILY_MART_SQL = _with(VALID_TRADES, PRICE_TICKS, SNAPSHOT_ROWS, """
t AS (SELECT CAST(trade_time AS DATE) AS day, base, count(*) AS trades, sum(volume * price_usd) AS trade_usd
      FROM vt WHERE base IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, {'t': tick_time, 'p': "partition", 'o': "offset", 'i': pos} AS place FROM usable),
p AS (SELECT CAST(tick_time AS DATE) AS day, base, arg_min(price, place) AS feed_open, arg_max(price, place) AS feed_close
      FROM o GROUP BY 1, 2),
s AS (SELECT day - 1 AS day, base, sum(volume_usd_24_hr) AS reported_usd, count(DISTINCT exchange) AS exchanges
      FROM snap WHERE base IS NOT NULL GROUP BY 1, 2),
k AS (SELECT day, base FROM t UNION SELECT day, base FROM p UNION SELECT day, base FROM s)""") + """
SELECT CAST(k.day AS DATE) AS day, k.base, coalesce(trades, 0) AS trades, trade_usd, feed_open, feed_close, reported_usd, exchanges
FROM k LEFT JOIN t ON k.day = t.day AND k.base = t.base LEFT JOIN p ON k.day = p.day AND k.base = p.base
LEFT JOIN s ON k.day = s.day AND k.base = s.base
"""

# The latest usable tick of every asset and moment.
LAST_TICKS = """
last_tick AS (SELECT base, tick_time, arg_max(price, {'p': "partition", 'o': "offset", 'i': pos}) AS price
              FROM usable GROUP BY base, tick_time)"""

TRADE_USD_PRICE_FILL_SQL = _with(VALID_TRADES, PRICE_TICKS, LAST_TICKS) + """
SELECT t."partition", t."offset", t.base, t.quote, t.trade_time, t.price,
  coalesce(t.price_usd, t.price * l.price) AS price_usd,
  CASE WHEN t.price_usd IS NOT NULL THEN 'sent' WHEN t.price * l.price IS NOT NULL THEN 'derived' END AS source
FROM vt t ASOF LEFT JOIN last_tick l ON t.quote = l.base AND t.trade_time >= l.tick_time
"""

LARGE_TRADE_AFTERMATH_SQL = _with(VALID_TRADES, PRICE_TICKS.replace("isfinite(price)", "isfinite(price) AND price > 0"),
                                  LAST_TICKS, """
l AS (SELECT "partition", "offset", base, direction, trade_time FROM vt WHERE base IS NOT NULL
      AND direction IN ('buy', 'sell') AND volume * price_usd >= 10000),
b AS (SELECT l.*, k.price AS before FROM l ASOF JOIN last_tick k ON l.base = k.base AND l.trade_time >= k.tick_time),
h AS (SELECT b.*, m, trade_time + to_minutes(m) AS at FROM b, unnest([1, 5, 15, 60]) AS u(m)
      WHERE trade_time + to_minutes(m) <= (SELECT max(tick_time) FROM usable)),
a AS (SELECT h.*, 100 * (k.price - before) / before AS move
      FROM h ASOF JOIN last_tick k ON h.base = k.base AND h.at >= k.tick_time)""") + """
SELECT base, direction, CAST(m AS INTEGER) AS horizon_minutes, count(*) AS trades, avg(move) AS mean_move_pct,
  avg(CASE WHEN move > 0 THEN 1.0 ELSE 0.0 END) AS rise_share FROM a GROUP BY 1, 2, 3
"""

# Name of each job -> the SQL stating its result with default parameters.
QUERIES = {
    "asset_list": ASSET_LIST_SQL,
    "trade_volume": TRADE_VOLUME_SQL,
    "recent_trades": RECENT_TRADES_SQL,
    "buy_sell_imbalance": BUY_SELL_IMBALANCE_SQL,
    "cumulative_volume_delta": CUMULATIVE_VOLUME_DELTA_SQL,
    "trade_ohlcv": TRADE_OHLCV_SQL,
    "asset_overview_24h": ASSET_OVERVIEW_24H_SQL,
    "volume_leaders_24h": VOLUME_LEADERS_24H_SQL,
    "late_trade_report": LATE_TRADE_REPORT_SQL,
    "trade_payload_dedup": TRADE_PAYLOAD_DEDUP_SQL,
    "trades_with_assets": TRADES_WITH_ASSETS_SQL,
    "trade_price_asof": TRADE_PRICE_ASOF_SQL,
    "trade_direction_streaks": TRADE_DIRECTION_STREAKS_SQL,
    "trade_price_outliers": TRADE_PRICE_OUTLIERS_SQL,
    "volume_spikes_hourly": VOLUME_SPIKES_HOURLY_SQL,
    "heavy_hitter_assets": HEAVY_HITTER_ASSETS_SQL,
    "latest_prices": LATEST_PRICES_SQL,
    "feed_selection": FEED_SELECTION_SQL,
    "price_movement": PRICE_MOVEMENT_SQL,
    "price_change_points": PRICE_CHANGE_POINTS_SQL,
    "price_spikes": PRICE_SPIKES_SQL,
    "price_feed_gaps": PRICE_FEED_GAPS_SQL,
    "price_gap_filled_series": PRICE_GAP_FILLED_SERIES_SQL,
    "realized_volatility_daily": REALIZED_VOLATILITY_DAILY_SQL,
    "ewma_price": EWMA_PRICE_SQL,
    "moving_average_crossover": MOVING_AVERAGE_CROSSOVER_SQL,
    "rsi_hourly": RSI_HOURLY_SQL,
    "return_correlation": RETURN_CORRELATION_SQL,
    "top_movers_24h": TOP_MOVERS_24H_SQL,
    "stale_assets_as_of": STALE_ASSETS_AS_OF_SQL,
    "price_vs_snapshot_price": PRICE_VS_SNAPSHOT_PRICE_SQL,
    "cross_exchange_spread": CROSS_EXCHANGE_SPREAD_SQL,
    "exchange_market_share": EXCHANGE_MARKET_SHARE_SQL,
    "exchange_volume_trend": EXCHANGE_VOLUME_TREND_SQL,
    "volume_percent_check": VOLUME_PERCENT_CHECK_SQL,
    "market_listing_changes": MARKET_LISTING_CHANGES_SQL,
    "top_exchanges_per_asset": TOP_EXCHANGES_PER_ASSET_SQL,
    "quote_currency_mix": QUOTE_CURRENCY_MIX_SQL,
    "market_dominance_daily": MARKET_DOMINANCE_DAILY_SQL,
    "exchange_summary": EXCHANGE_SUMMARY_SQL,
    "market_csv_validation": MARKET_CSV_VALIDATION_SQL,
    "market_fetch_status": MARKET_FETCH_STATUS_SQL,
    "snapshot_retention": SNAPSHOT_RETENTION_SQL,
    "conversion_graph_components": CONVERSION_GRAPH_COMPONENTS_SQL,
    "trade_vs_snapshot_volume": TRADE_VS_SNAPSHOT_VOLUME_SQL,
    "tracked_market_fetch": TRACKED_MARKET_FETCH_SQL,
    "asset_daily_mart": ASSET_DAILY_MART_SQL,
    "trade_usd_price_fill": TRADE_USD_PRICE_FILL_SQL,
    "large_trade_aftermath": LARGE_TRADE_AFTERMATH_SQL,
}
