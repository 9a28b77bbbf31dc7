"""Reference SQL (DuckDB dialect) for the tick-topic batch jobs, used to test them.

The constants read a view named ``tick_feed`` in the Kafka record shape.
Rounding to 2 decimals on the exact binary value is ``printf('%.2f', x)``;
the window alert rate rounds ``x * 100`` half to even.
"""

from quotelake.plans.daily_sql import SNAPSHOT_QUOTES
from quotelake.schema import QUOTE_FIELDS

_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number(i: int) -> str:
    return f"CASE WHEN regexp_full_match(t[{i}], {_NUM}) THEN TRY_CAST(t[{i}] AS DOUBLE) END"


# Decoded and valid ticks: one row per record (copies at the same offset
# count once), envelopes of either form, 13-token lines.
VALID_TICKS_CTE = f"""
WITH records AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM tick_feed
), texts AS (
  SELECT partition, "offset", timestamp, decode(value) AS text FROM records WHERE value IS NOT NULL
), envelopes AS (
  SELECT partition, "offset", timestamp,
    CASE WHEN json_valid(text) AND json_type(text, '$.value') = 'VARCHAR'
         THEN replace(json_extract_string(text, '$.value'), chr(10), '') END AS line
  FROM texts
), tokens AS (
  SELECT partition, "offset", timestamp, string_split(line, ',') AS t FROM envelopes
  WHERE line IS NOT NULL
), decoded AS (
  SELECT partition, "offset", timestamp, t[1] AS name, t[2] AS code,
    {_number(3)} AS price, {_number(4)} AS chg, {_number(5)} AS pct_chg, {_number(6)} AS ytd_pct,
    {_number(7)} AS volume, {_number(8)} AS amount, {_number(9)} AS turnover_rate,
    {_number(10)} AS pe_ttm, {_number(11)} AS dividend_yield, {_number(12)} AS market_cap,
    TRY_CAST(t[13] AS BIGINT) AS epoch_s,
    NOT list_contains(t, '') AS complete
  FROM tokens
  WHERE len(t) = 13 AND regexp_full_match(t[3], {_NUM}) AND regexp_full_match(t[13], '[+-]?[0-9]+')
), valid AS (
  SELECT partition, "offset", timestamp, name, code, price, chg, pct_chg, ytd_pct, volume, amount,
    turnover_rate, pe_ttm, dividend_yield, market_cap, epoch_s,
    DATE '1970-01-01' + CAST(floor((epoch_s + 28800) / 86400.0) AS INTEGER) AS day
  FROM decoded WHERE complete AND epoch_s <> 0
), inputs AS (
  SELECT partition, "offset", timestamp, name, code, price, volume,
    coalesce(amount, 0.0) AS amount, turnover_rate, epoch_s, day
  FROM valid WHERE volume IS NOT NULL AND turnover_rate IS NOT NULL AND turnover_rate <> 0
), numbered AS (
  SELECT *,
    row_number() OVER w AS k,
    lag(volume) OVER w AS prev_volume,
    first_value(volume) OVER w AS first_volume,
    first_value(CAST(trunc(volume / turnover_rate) AS BIGINT) * 100) OVER w AS s
  FROM inputs WINDOW w AS (PARTITION BY name ORDER BY epoch_s, partition, "offset")
), increments AS (
  SELECT partition, "offset", name, code, price, k,
    CASE WHEN k = 1 THEN volume WHEN k = 2 THEN -1.0
         WHEN k = 3 THEN volume - first_volume ELSE volume - prev_volume END AS volume_delta,
    CASE WHEN k = 1 THEN amount ELSE CAST(s AS DOUBLE) END AS shares,
    CASE WHEN k = 1 THEN turnover_rate WHEN k = 2 THEN -1.0
         WHEN s = 0 THEN NULL
         ELSE printf('%.2f', (CASE WHEN k = 3 THEN volume - first_volume
                                   ELSE volume - prev_volume END) / s * 100)::DOUBLE + 0.0
    END AS score,
    epoch_s
  FROM numbered
), signals AS (
  SELECT * FROM increments WHERE score IS NOT NULL AND score NOT IN (-1.0, 0.0)
), corrected AS (
  SELECT partition, "offset", name, code, day, price, k, volume - prev_volume AS volume_delta,
    CAST(s AS DOUBLE) AS shares,
    CASE WHEN s = 0 THEN NULL
         ELSE printf('%.2f', (volume - prev_volume) / s * 100)::DOUBLE + 0.0 END AS score,
    epoch_s
  FROM (
    SELECT *,
      row_number() OVER w AS k,
      lag(volume) OVER w AS prev_volume,
      first_value(CAST(trunc(volume / turnover_rate) AS BIGINT) * 100) OVER w AS s
    FROM inputs WINDOW w AS (PARTITION BY name, day ORDER BY epoch_s, partition, "offset")
  ) WHERE k >= 2
), expanded AS (
  SELECT v.*, unnest(range(CAST(floor(epoch_s / 5) * 5 - 25 AS BIGINT),
                           CAST(floor(epoch_s / 5) * 5 + 1 AS BIGINT), 5)) AS window_start
  FROM valid v
), extremes AS (
  SELECT name, window_start, window_start + 30 AS window_end,
    arg_min(code, (epoch_s, partition, "offset")) AS code,
    count(*) AS ticks,
    arg_min(price, (-price, epoch_s, partition, "offset")) AS hi_price,
    arg_min(market_cap, (-price, epoch_s, partition, "offset")) AS hi_market_cap,
    arg_min(epoch_s, (-price, epoch_s, partition, "offset")) AS hi_epoch_s,
    arg_min(price, (price, epoch_s, partition, "offset")) AS lo_price,
    arg_min(market_cap, (price, epoch_s, partition, "offset")) AS lo_market_cap,
    arg_min(epoch_s, (price, epoch_s, partition, "offset")) AS lo_epoch_s
  FROM expanded GROUP BY name, window_start
), streak_moves AS (
  SELECT *, sign(price - lag(price) OVER w) AS d,
    first_value(code) OVER w AS first_code,
    first_value(price) OVER w AS first_price
  FROM valid WINDOW w AS (PARTITION BY name ORDER BY epoch_s, partition, "offset")
), streak_dirs AS (
  SELECT *,
    coalesce(last_value(CASE WHEN d <> 0 THEN d END IGNORE NULLS) OVER (
      PARTITION BY name ORDER BY epoch_s, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS dir_before,
    sum(CASE WHEN d <> 0 THEN 1 ELSE 0 END) OVER (
      PARTITION BY name ORDER BY epoch_s, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moves
  FROM streak_moves
), streak_flips AS (
  SELECT *, coalesce(d <> 0 AND d <> dir_before, false) AS flip,
    CASE WHEN d <> 0 THEN d ELSE dir_before END AS direction
  FROM streak_dirs
), streaks AS (
  SELECT partition, "offset", name, first_code AS code, epoch_s, price,
    CAST(direction AS INTEGER) AS direction,
    CAST(moves - coalesce(last_value(CASE WHEN flip THEN moves END IGNORE NULLS) OVER w, 0) AS BIGINT) AS count,
    coalesce(last_value(CASE WHEN flip THEN price END IGNORE NULLS) OVER w, first_price) AS run_start_price
  FROM streak_flips
  WINDOW w AS (PARTITION BY name ORDER BY epoch_s, partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), streak_alerts AS (
  SELECT *, printf('%.2f', abs(price - run_start_price) / run_start_price * 100)::DOUBLE + 0.0 AS rate
  FROM streaks WHERE run_start_price <> 0
)
"""

_VALID_COLUMNS = ("partition, \"offset\", timestamp, name, code, price, chg, pct_chg, ytd_pct, "
                  "volume, amount, turnover_rate, pe_ttm, dividend_yield, market_cap, epoch_s")

DECODED_TICKS = VALID_TICKS_CTE + f"SELECT {_VALID_COLUMNS}, complete FROM decoded"
VALID_TICKS = VALID_TICKS_CTE + f"SELECT {_VALID_COLUMNS}, day FROM valid"
WATCHED_STOCK_TICKS = VALID_TICKS_CTE + """
SELECT partition, "offset", name, code, price, epoch_s FROM valid WHERE name = '澜衡金控'
"""
TICK_NUMBERS = VALID_TICKS_CTE + """
SELECT partition, "offset", name, epoch_s,
  row_number() OVER (PARTITION BY name ORDER BY epoch_s, partition, "offset") AS tick_no
FROM valid
"""
PRICE_MOVE_COUNTS = VALID_TICKS_CTE + """
SELECT partition, "offset", name, epoch_s,
  1 + sum(changed) OVER (PARTITION BY name ORDER BY epoch_s, partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moves
FROM (
  SELECT *, CASE WHEN k = 1 THEN 0 WHEN k = 2 THEN CASE WHEN price <> 0 THEN 1 ELSE 0 END
                 WHEN price <> prev THEN 1 ELSE 0 END AS changed
  FROM (SELECT *, row_number() OVER w AS k, lag(price) OVER w AS prev
        FROM valid WINDOW w AS (PARTITION BY name ORDER BY epoch_s, partition, "offset"))
)
"""
PRICE_STREAKS = VALID_TICKS_CTE + """
SELECT partition, "offset", name, code, epoch_s, price, direction, count, run_start_price FROM streaks
"""
STREAK_ALERTS = VALID_TICKS_CTE + """
SELECT partition, "offset", name, code, epoch_s, price, direction, count, run_start_price, rate
FROM streak_alerts WHERE count > 4 AND rate > 0.3
"""
TURNOVER_INPUTS = VALID_TICKS_CTE + """
SELECT partition, "offset", timestamp, name, code, price, volume, amount, turnover_rate, epoch_s, day
FROM inputs
"""
SHARE_ESTIMATES = VALID_TICKS_CTE + """
SELECT name, code, epoch_s, partition, "offset", s AS shares FROM numbered WHERE k = 1
"""
TURNOVER_INCREMENTS = VALID_TICKS_CTE + "SELECT * FROM increments"
TURNOVER_INCREMENTS_CORRECTED = VALID_TICKS_CTE + "SELECT * FROM corrected"
TURNOVER_SIGNALS = VALID_TICKS_CTE + "SELECT * FROM signals"
_BOARD = ("name, code, price, volume_delta, shares, score, epoch_s, partition, \"offset\"")
TOP_TURNOVER_SIGNALS = VALID_TICKS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, epoch_s, partition, "offset") AS INTEGER) AS rank,
  {_BOARD}
FROM (SELECT * FROM signals ORDER BY score DESC, epoch_s, partition, "offset" LIMIT 5)
"""
TOP_TURNOVER_STOCKS = VALID_TICKS_CTE + f"""
, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC, epoch_s, partition, "offset") AS r
    FROM signals) WHERE r = 1
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, epoch_s, partition, "offset") AS INTEGER) AS rank,
  {_BOARD}
FROM (SELECT * FROM best ORDER BY score DESC, epoch_s, partition, "offset" LIMIT 5)
"""
TOP_CORRECTED_SIGNALS_PER_DAY = VALID_TICKS_CTE + f"""
SELECT day, rank, {_BOARD} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, epoch_s, partition, "offset")
                 AS INTEGER) AS rank
  FROM corrected WHERE score IS NOT NULL AND score <> 0)
WHERE rank <= 5
"""
RUNNING_TURNOVER_BOARDS = VALID_TICKS_CTE + """
, candidates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY epoch_s ORDER BY score DESC, partition, "offset") AS r
    FROM signals) WHERE r <= 5
), seconds AS (SELECT DISTINCT epoch_s AS as_of_epoch_s FROM signals)
SELECT as_of_epoch_s, rank, name, code, price, score, epoch_s, partition, "offset" FROM (
  SELECT s.as_of_epoch_s, c.*,
    CAST(row_number() OVER (PARTITION BY s.as_of_epoch_s
                            ORDER BY c.score DESC, c.epoch_s, c.partition, c."offset") AS INTEGER) AS rank
  FROM seconds s JOIN candidates c ON c.epoch_s <= s.as_of_epoch_s)
WHERE rank <= 5
"""
SLIDING_EXTREMES = VALID_TICKS_CTE + "SELECT * FROM extremes"


def _alerts(field: str) -> str:
    return VALID_TICKS_CTE + f"""
, rated AS (
  SELECT name, code, window_start, window_end,
    CASE WHEN hi_{field} > lo_{field} THEN 'rise' WHEN hi_{field} < lo_{field} THEN 'fall' END AS state,
    round_even(CASE WHEN hi_{field} > lo_{field} AND lo_price <> 0 THEN (hi_price - lo_price) / lo_price
                    WHEN hi_{field} < lo_{field} AND hi_price <> 0 THEN (hi_price - lo_price) / hi_price
               END * 100 * 100, 0) / 100 + 0.0 AS rate
  FROM extremes
)
SELECT * FROM rated WHERE state IS NOT NULL AND rate > 0.25
"""


FAST_CHANGE_ALERTS = _alerts("market_cap")
FAST_CHANGE_ALERTS_BY_TIME = _alerts("epoch_s")
FAST_CHANGE_ALERT_SUMMARY = FAST_CHANGE_ALERTS_BY_TIME.replace(
    "SELECT * FROM rated WHERE state IS NOT NULL AND rate > 0.25", """
, alerts AS (SELECT * FROM rated WHERE state IS NOT NULL AND rate > 0.25)
SELECT DATE '1970-01-01' + CAST(floor((window_start + 28800) / 86400.0) AS INTEGER) AS day,
  name, state, count(*) AS alerts, max(rate) AS max_rate, min(window_start) AS first_window_start
FROM alerts GROUP BY ALL
""")
LATE_TICKS = VALID_TICKS_CTE + """
, arrivals AS (
  SELECT *, CAST(floor(epoch_us(timestamp) / 1000000.0) AS BIGINT) AS arrival FROM valid
), marks AS (
  SELECT arrival,
    max(max_epoch_s) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2
      AS watermark
  FROM (SELECT arrival, max(epoch_s) AS max_epoch_s FROM arrivals GROUP BY arrival)
)
SELECT a.partition, a."offset", a.name, a.epoch_s, a.timestamp, m.watermark
FROM arrivals a JOIN marks m USING (arrival)
WHERE floor(a.epoch_s / 5) * 5 + 30 <= m.watermark
"""

LATE_TICK_SHARE = LATE_TICKS.replace(
    """SELECT a.partition, a."offset", a.name, a.epoch_s, a.timestamp, m.watermark
FROM arrivals a JOIN marks m USING (arrival)
WHERE floor(a.epoch_s / 5) * 5 + 30 <= m.watermark
""", """
SELECT DATE '1970-01-01' + CAST(floor((a.epoch_s + 28800) / 86400.0) AS INTEGER) AS day,
  count(*) AS valid_ticks,
  count(*) FILTER (WHERE floor(a.epoch_s / 5) * 5 + 30 <= m.watermark) AS late_ticks,
  count(*) FILTER (WHERE floor(a.epoch_s / 5) * 5 + 30 <= m.watermark) / count(*) AS late_share
FROM arrivals a JOIN marks m USING (arrival)
GROUP BY 1
""")

MINUTE_BARS = VALID_TICKS_CTE + """
, deliveries AS (
  SELECT partition, "offset",
    row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS nth
  FROM (SELECT DISTINCT partition, "offset", timestamp, value FROM tick_feed WHERE value IS NOT NULL)
), bars AS (
  SELECT code, epoch_s - ((epoch_s % 60) + 60) % 60 AS bar_start,
    arg_min(price, (epoch_s, partition, "offset")) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (epoch_s, partition, "offset")) AS close, count(*) AS ticks,
    max(volume) AS volume, max(amount) AS amount
  FROM valid JOIN deliveries USING (partition, "offset") WHERE nth = 1 GROUP BY ALL
), dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((bar_start + 28800) / 86400.0) AS INTEGER) AS day FROM bars
)
SELECT code, bar_start, day, open, high, low, close, ticks,
  coalesce(max(volume) OVER now, 0) - coalesce(max(volume) OVER earlier, 0) AS volume,
  coalesce(max(amount) OVER now, 0) - coalesce(max(amount) OVER earlier, 0) AS amount
FROM dated
WINDOW now AS (PARTITION BY code, day ORDER BY bar_start ROWS UNBOUNDED PRECEDING),
  earlier AS (PARTITION BY code, day ORDER BY bar_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ALERT_BACKTEST = FAST_CHANGE_ALERTS_BY_TIME.replace(
    "SELECT * FROM rated WHERE state IS NOT NULL AND rate > 0.25", """
, alerts AS (
  SELECT 'fast_change' AS kind, name, state, window_start + 30 AS raised FROM rated WHERE state IS NOT NULL AND rate > 0.25
  UNION ALL
  SELECT 'streak', name, CASE WHEN direction = 1 THEN 'rise' ELSE 'fall' END, epoch_s FROM streak_alerts WHERE count > 4 AND rate > 0.3
), moments AS (
  SELECT DISTINCT name, raised FROM alerts
), before AS (
  SELECT name, raised, arg_max(price, (epoch_s, partition, "offset")) AS entry
  FROM moments JOIN valid USING (name) WHERE epoch_s <= raised GROUP BY ALL
), later AS (
  SELECT name, raised, arg_max(price, (epoch_s, partition, "offset")) AS exit
  FROM moments JOIN valid USING (name) WHERE epoch_s > raised AND epoch_s <= raised + 300 GROUP BY ALL
), changes AS (
  SELECT a.*, CASE WHEN entry <> 0 THEN (exit - entry) / entry * 100 END AS change
  FROM alerts a LEFT JOIN before USING (name, raised) LEFT JOIN later USING (name, raised)
)
SELECT DATE '1970-01-01' + CAST(floor((raised + 28800) / 86400.0) AS INTEGER) AS day, kind, state,
  count(*) AS alerts, count(change) AS judged,
  count(*) FILTER (WHERE CASE WHEN state = 'rise' THEN change > 0 ELSE change < 0 END) AS hits, avg(change) AS mean_change
FROM changes GROUP BY ALL
""")

# Landed quotes and ticks of the topic side by side.
BOTH_SOURCES_CTE = SNAPSHOT_QUOTES.rstrip() + VALID_TICKS_CTE.replace("WITH records", ", records", 1).rstrip()
_VALUES = [f for f in QUOTE_FIELDS if f not in ("code", "epoch_s")]
QUOTE_HISTORY = BOTH_SOURCES_CTE + f"""
, both_sources AS (
  SELECT code, epoch_s, {", ".join(_VALUES)}, 1 AS landed FROM snapshot_quotes
  UNION ALL SELECT code, epoch_s, {", ".join(_VALUES)}, 0 FROM decoded
), ranked_quotes AS (
  SELECT *, row_number() OVER (PARTITION BY code, epoch_s ORDER BY landed DESC, {", ".join(f"{c} DESC NULLS LAST" for c in _VALUES)}) AS nth,
    sum(landed) OVER same AS file_rows, sum(1 - landed) OVER same AS topic_rows,
    {" OR ".join(f"coalesce(min({c}) OVER same < max({c}) OVER same, false)" for c in _VALUES[1:])} AS differs
  FROM both_sources WHERE price IS NOT NULL AND epoch_s <> 0 WINDOW same AS (PARTITION BY code, epoch_s)
)
SELECT * EXCLUDE (nth, landed), DATE '1970-01-01' + CAST(floor((epoch_s + 28800) / 86400.0) AS INTEGER) AS day FROM ranked_quotes WHERE nth = 1
"""

VOLUME_SURGES = BOTH_SOURCES_CTE + """
, history AS (
  SELECT code, day AS past, (epoch_s + 28800) % 86400 AS second, volume FROM snapshot_quotes
  WHERE volume IS NOT NULL AND day = DATE '1970-01-01' + CAST(floor((epoch_s + 28800) / 86400.0) AS INTEGER)
), earlier AS (
  SELECT t.code, t.day, h.past, count(*) OVER (PARTITION BY t.code, t.day) AS days
  FROM (SELECT DISTINCT code, day FROM valid) t JOIN (SELECT DISTINCT code, past FROM history) h ON h.code = t.code AND h.past < t.day
  QUALIFY row_number() OVER (PARTITION BY t.code, t.day ORDER BY h.past DESC) <= 5
), reached AS (
  SELECT t.partition, t."offset", t.code, t.day, t.epoch_s, t.volume, e.days, max(h.volume) AS volume_then
  FROM valid t JOIN earlier e USING (code, day)
  LEFT JOIN history h ON h.code = t.code AND h.past = e.past AND h.second <= (t.epoch_s + 28800) % 86400
  WHERE t.volume IS NOT NULL GROUP BY t.partition, t."offset", t.code, t.day, t.epoch_s, t.volume, e.days, e.past
), measured AS (
  SELECT day, code, epoch_s, volume, coalesce(sum(volume_then), 0) / days AS usual
  FROM reached GROUP BY partition, "offset", day, code, epoch_s, volume, days
)
SELECT *, volume / usual AS ratio FROM measured WHERE usual > 0
QUALIFY row_number() OVER (PARTITION BY day, code ORDER BY volume / usual DESC, epoch_s, volume DESC) = 1
"""
