"""Reference SQL (DuckDB dialect) for the daily reports, used to test them.

Each constant states what one daily job returns, over a view named
``snapshot_lines``. The exact mean is computed in integer arithmetic on
prices scaled to 10^-6 units, then rounded half to even.
"""

# Typed snapshot quotes: 13-token lines, numeric tokens by pattern.
SNAPSHOT_QUOTES = r"""
WITH split_lines AS (
  SELECT path, string_split(line, ',') AS t FROM snapshot_lines
), snapshot_quotes AS (
  SELECT
    TRY_CAST(regexp_extract(path, '([^/]+)/[^/]*$', 1) AS DATE) AS day,
    TRY_CAST(NULLIF(regexp_extract(path, '(?:^|/)stock_[^/]*_([0-9]+)th\.txt$', 1), '') AS INTEGER) AS crawl_no,
    t[1] AS name, t[2] AS code,
    CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[4] AS DOUBLE) END AS chg,
    CASE WHEN regexp_full_match(t[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[5] AS DOUBLE) END AS pct_chg,
    CASE WHEN regexp_full_match(t[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[6] AS DOUBLE) END AS ytd_pct,
    CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[7] AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(t[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[8] AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(t[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[9] AS DOUBLE) END AS turnover_rate,
    CASE WHEN regexp_full_match(t[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[10] AS DOUBLE) END AS pe_ttm,
    CASE WHEN regexp_full_match(t[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[11] AS DOUBLE) END AS dividend_yield,
    CASE WHEN regexp_full_match(t[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[12] AS DOUBLE) END AS market_cap,
    CASE WHEN regexp_full_match(t[13], '[+-]?[0-9]+') THEN TRY_CAST(t[13] AS BIGINT) END AS epoch_s,
    t[3] AS price_token
  FROM split_lines WHERE len(t) = 13
), daily_ticks AS (
  SELECT * FROM snapshot_quotes WHERE price IS NOT NULL AND epoch_s IS NOT NULL
), name_stats AS (
  SELECT day, name,
    count(*) AS ticks,
    arg_min(code, (epoch_s, crawl_no, price, code)) AS code,
    CAST(sum(CAST(round(CAST(price_token AS DECIMAL(38,10)) * 1000000) AS HUGEINT)) AS HUGEINT) AS units,
    greatest(max(price), -1.0) AS high,
    min(price) AS low,
    arg_min(price, (epoch_s, crawl_no, price)) AS first_price,
    arg_max(price, (epoch_s, crawl_no, price)) AS last_price
  FROM daily_ticks GROUP BY day, name
), name_report AS (
  SELECT *,
    units // (ticks * 1000) AS q,
    units % (ticks * 1000) AS r,
    CASE WHEN first_price = 0 THEN NULL
         ELSE printf('%.3f', (last_price - first_price) / first_price * 100)::DOUBLE + 0.0 END AS rate
  FROM name_stats
), name_summary AS (
  SELECT day, name, code, ticks,
    (CASE WHEN 2 * r > ticks * 1000 THEN q + 1
          WHEN 2 * r < ticks * 1000 THEN q
          WHEN q % 2 = 0 THEN q ELSE q + 1 END)::DOUBLE / 1000 AS avg,
    high, low, first_price, last_price, rate
  FROM name_report
), code_change AS (
  SELECT day, code, substr(code, 1, 2) AS market,
    arg_max(price, (epoch_s, crawl_no, price)) - arg_min(price, (epoch_s, crawl_no, price)) AS net_change
  FROM daily_ticks GROUP BY day, code
), breadth AS (
  SELECT day, market,
    count(*) FILTER (WHERE net_change > 0) AS rise,
    count(*) FILTER (WHERE net_change = 0) AS const,
    count(*) FILTER (WHERE net_change < 0) AS fall
  FROM code_change GROUP BY day, market
)
"""

READ_SNAPSHOTS = SNAPSHOT_QUOTES + """
SELECT day, crawl_no, name, code, price, chg, pct_chg, ytd_pct, volume, amount, turnover_rate,
       pe_ttm, dividend_yield, market_cap, epoch_s
FROM snapshot_quotes
"""

PRICE_TICKS = SNAPSHOT_QUOTES + """
SELECT day, crawl_no, name, code, substr(code, 1, 2) AS market, price, epoch_s FROM daily_ticks
"""

SESSION_TICKS = SNAPSHOT_QUOTES + """
SELECT day, crawl_no, name, code, substr(code, 1, 2) AS market, price, epoch_s
FROM daily_ticks
WHERE NOT coalesce(
  (((epoch_s + 28800) % 86400 + 86400) % 86400 BETWEEN 41400 AND 46800)
  OR (((epoch_s + 28800) % 86400 + 86400) % 86400 >= 55860), false)
"""

DAILY_AVERAGE_PRICE = SNAPSHOT_QUOTES + "SELECT day, name, code, avg FROM name_summary"
DAILY_HIGH_PRICE = SNAPSHOT_QUOTES + "SELECT day, name, high FROM name_summary"
DAILY_LOW_PRICE = SNAPSHOT_QUOTES + "SELECT day, name, low FROM name_summary"
DAILY_STOCK_SUMMARY = SNAPSHOT_QUOTES + """
SELECT day, name, code, ticks, avg, high, low, first_price, last_price, rate FROM name_summary
"""
DAILY_RETURN = SNAPSHOT_QUOTES + """
SELECT day, name, rate,
  CASE WHEN rate IS NULL THEN NULL
       ELSE regexp_replace(regexp_replace(printf('%.3f', rate), '0+$', ''), '\\.$', '.0') || '%' END AS label
FROM name_summary
"""
CODE_NET_CHANGE = SNAPSHOT_QUOTES + "SELECT day, code, market, net_change FROM code_change"
MARKET_BREADTH_MOVEMENTS = SNAPSHOT_QUOTES + """
SELECT day, market, 'rise' AS movement, rise AS stocks FROM breadth
UNION ALL SELECT day, market, 'const', const FROM breadth
UNION ALL SELECT day, market, 'fall', fall FROM breadth
"""
BREADTH_REPORT = SNAPSHOT_QUOTES + """
SELECT day, market, rise, const, fall, strftime(day, '%Y-%m-%d') AS time FROM breadth
"""

QUARANTINED_LINES = r"""
WITH s AS (SELECT path, line, string_split(line, ',') AS t FROM snapshot_lines)
SELECT path, line,
  CASE WHEN len(t) <> 13 THEN 'field_count'
       WHEN NOT regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'price'
       WHEN NOT regexp_full_match(t[13], '[+-]?[0-9]+') THEN 'time'
       WHEN list_contains(t, '') THEN 'empty_field'
       WHEN TRY_CAST(t[13] AS BIGINT) = 0 THEN 'zero_time' END AS reason
FROM s
WHERE len(t) <> 13
   OR NOT regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
   OR NOT regexp_full_match(t[13], '[+-]?[0-9]+')
   OR list_contains(t, '')
   OR TRY_CAST(t[13] AS BIGINT) = 0
"""

SNAPSHOT_FILE_ORDER = r"""
WITH files AS (
  SELECT DISTINCT path FROM snapshot_lines
  WHERE regexp_matches(path, '(^|/)stock_[^/]*_[0-9]+th\.txt$')
), typed AS (
  SELECT path,
    regexp_replace(path, '/?[^/]*$', '') AS folder,
    TRY_CAST(regexp_extract(path, '([^/]+)/[^/]*$', 1) AS DATE) AS day,
    TRY_CAST(regexp_extract(path, '(?:^|/)stock_[^/]*_([0-9]+)th\.txt$', 1) AS INTEGER) AS crawl_no
  FROM files
)
SELECT path, folder, day, crawl_no,
  CAST(row_number() OVER (PARTITION BY folder ORDER BY crawl_no, path) AS INTEGER) AS file_rank
FROM typed
"""

SESSION_DAILY_SUMMARY = SNAPSHOT_QUOTES.replace(
    "FROM daily_ticks GROUP BY day, name",
    """FROM daily_ticks
  WHERE NOT coalesce(
    (((epoch_s + 28800) % 86400 + 86400) % 86400 BETWEEN 41400 AND 46800)
    OR (((epoch_s + 28800) % 86400 + 86400) % 86400 >= 55860), false)
  GROUP BY day, name""") + """
SELECT day, name, code, ticks, avg, high, low, first_price, last_price, rate FROM name_summary
"""

CODE_NAME_HISTORY = SNAPSHOT_QUOTES + """
SELECT day, code, name, count(*) AS ticks, min(epoch_s) AS first_epoch_s,
       max(epoch_s) AS last_epoch_s
FROM daily_ticks GROUP BY day, code, name
"""

CODE_DAILY_SUMMARY = (SNAPSHOT_QUOTES
    .replace("GROUP BY day, name\n), name_report", "GROUP BY day, code\n), name_report")
    .replace("SELECT day, name,\n    count(*)", "SELECT day, code,\n    count(*)")
    .replace("arg_min(code, (epoch_s, crawl_no, price, code)) AS code", "arg_max(name, (epoch_s, crawl_no, price, name)) AS name")
) + "SELECT day, code, name, ticks, avg, high, low, first_price, last_price, rate FROM name_summary"

CRAWL_CHANGES = SNAPSHOT_QUOTES.rstrip() + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, crawl_no, code
                               ORDER BY epoch_s DESC, price DESC, market_cap DESC, name DESC) AS nth
  FROM snapshot_quotes WHERE price > 0 AND market_cap > 0 AND epoch_s IS NOT NULL
), changes AS (
  SELECT day, crawl_no, code, name, price, substr(code, 1, 2) AS market,
    lag(market_cap) OVER crawls AS previous_cap,
    (price - lag(price) OVER crawls) / lag(price) OVER crawls * 100 AS change,
    max(price) OVER crawls AS peak
  FROM ranked WHERE nth = 1 WINDOW crawls AS (PARTITION BY code ORDER BY day, crawl_no)
), averages AS (
  SELECT day, crawl_no, market, count(*) AS stocks,
    coalesce(sum(change * previous_cap) / sum(previous_cap), 0) AS change_pct
  FROM changes GROUP BY ALL
)
"""
MARKET_INDEX = CRAWL_CHANGES + """
SELECT *, 1000 * product(1 + change_pct / 100) OVER (PARTITION BY market ORDER BY day, crawl_no) AS index_value
FROM averages
"""
STOCK_RISK = CRAWL_CHANGES + """
, paired AS (
  SELECT c.*, CASE WHEN change IS NOT NULL THEN change_pct END AS m
  FROM changes c JOIN averages a USING (day, crawl_no, market)
)
SELECT code, arg_max(name, (day, crawl_no)) AS name, count(*) AS quotes,
  (arg_max(price, (day, crawl_no)) / arg_min(price, (day, crawl_no)) - 1) * 100 AS return_pct,
  stddev_samp(change) AS volatility,
  CASE WHEN min(m) < max(m) THEN covar_samp(change, m) / var_samp(m) END AS beta,
  max((peak - price) / peak * 100) AS max_drawdown_pct
FROM paired GROUP BY code
"""

TURNOVER_STRATEGY = CRAWL_CHANGES.replace("name DESC) AS nth", "name DESC, turnover_rate DESC NULLS LAST) AS nth") + """
, crawls AS (
  SELECT day, crawl_no, row_number() OVER (ORDER BY day, crawl_no) AS crawl
  FROM (SELECT DISTINCT day, crawl_no FROM ranked)
), quoted AS (
  SELECT crawl, code, price,
    round(turnover_rate - lag(turnover_rate) OVER (PARTITION BY code, day ORDER BY crawl), 6) AS growth
  FROM ranked JOIN crawls USING (day, crawl_no) WHERE nth = 1
), moves AS (
  SELECT b.crawl + 1 AS crawl, b.growth, coalesce((n.price - b.price) / b.price * 100, 0) AS move,
    row_number() OVER (PARTITION BY b.crawl ORDER BY b.growth DESC NULLS LAST, b.code) AS place
  FROM quoted b LEFT JOIN quoted n ON n.code = b.code AND n.crawl = b.crawl + 1
), returns AS (
  SELECT crawl, count(*) FILTER (growth > 0 AND place <= 5) AS held,
    avg(move) FILTER (growth > 0 AND place <= 5) AS return_pct, avg(move) AS market_pct
  FROM moves GROUP BY crawl
), filled AS (
  SELECT day, crawl_no, coalesce(held, 0) AS held, coalesce(return_pct, 0) AS return_pct, coalesce(market_pct, 0) AS market_pct
  FROM crawls LEFT JOIN returns USING (crawl)
)
SELECT *, 1000 * product(1 + return_pct / 100) OVER so_far AS value,
  1000 * product(1 + market_pct / 100) OVER so_far AS market_value
FROM filled WINDOW so_far AS (ORDER BY day, crawl_no)
"""

ADJUSTED_PRICES = SNAPSHOT_QUOTES.rstrip() + """
, days AS (
  SELECT day, code, arg_min(price, (epoch_s, crawl_no, price, chg)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (epoch_s, crawl_no, price, chg)) AS close,
    arg_max(price - chg, (epoch_s, crawl_no, price, chg)) AS prev_close
  FROM snapshot_quotes WHERE price > 0 AND price - chg > 0 AND epoch_s <> 0 GROUP BY day, code
), steps AS (
  SELECT *, coalesce(lead(prev_close) OVER (PARTITION BY code ORDER BY day) / close, 1) AS step FROM days
), factors AS (
  SELECT * EXCLUDE (step), product(step) OVER (PARTITION BY code ORDER BY day DESC) AS factor FROM steps
)
SELECT *, close * factor AS adj_close FROM factors
"""

STOCK_PEERS = CRAWL_CHANGES + """
, pairs AS (
  SELECT a.code, b.code AS peer, count(*) AS common, round(corr(a.change, b.change), 6) AS correlation
  FROM changes a JOIN changes b USING (day, crawl_no)
  WHERE a.code <> b.code AND a.change IS NOT NULL AND b.change IS NOT NULL
  GROUP BY a.code, b.code
  HAVING count(*) >= 20 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY correlation DESC, peer) AS rank, peer, correlation, common
FROM pairs QUALIFY rank <= 10
"""
