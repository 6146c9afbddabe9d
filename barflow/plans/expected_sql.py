"""DuckDB SQL stating what the named queries return, used to test them.

Each constant is a complete query over the pipeline's tables registered as views
under their names (``feed_rows``, ``feed_files``, ``file_log``, ``month_log``,
``snapshot_rows``). Shared steps are written once as CTE text and composed.
Timestamps come out as naive UTC values.
"""

from __future__ import annotations

# Parse a raw date text column `x` the way parse_bar_time does.
_PARSE = r"""CASE WHEN regexp_matches(regexp_replace({x}, '^\s+|\s+$', '', 'g'),
                 '^\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}}([+-]\d{{2}}:\d{{2}})?)?$')
     THEN timezone('UTC', try_strptime(
          substr(regexp_replace({x}, '^\s+|\s+$', '', 'g'), 1, 10) || 'T' ||
          CASE WHEN length(regexp_replace({x}, '^\s+|\s+$', '', 'g')) > 10
               THEN substr(regexp_replace({x}, '^\s+|\s+$', '', 'g'), 12, 8) ELSE '00:00:00' END ||
          CASE WHEN length(regexp_replace({x}, '^\s+|\s+$', '', 'g')) > 19
               THEN substr(regexp_replace({x}, '^\s+|\s+$', '', 'g'), 20, 6) ELSE '+00:00' END,
          '%Y-%m-%dT%H:%M:%S%z')) END"""


def parse_date(x: str) -> str:
    return _PARSE.format(x=x)


def _nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


FILE_INFO_CTE = """file_info AS (
  SELECT file_path,
         coalesce(list_contains(list_transform(string_split(header, ','), lambda x: lower(x)), 'ticker'), false)
           AS has_column,
         nullif(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^([^_]*)_', 1), '') AS name_ticker
  FROM feed_files)"""

PARSED_CTE = f"""parsed AS (
  SELECT r.source_file, r.line_no, r.date_text, {parse_date('r.date_text')} AS date,
         {_nan('r.open')} AS open, {_nan('r.high')} AS high, {_nan('r.low')} AS low,
         {_nan('r.close')} AS close, r.volume,
         CASE WHEN coalesce(i.has_column, false) THEN r.ticker ELSE i.name_ticker END AS ticker,
         r.name,
         coalesce(i.has_column, false) AS has_column,
         (NOT coalesce(i.has_column, false) AND i.name_ticker IS NULL) AS rejected
  FROM feed_rows r LEFT JOIN file_info i ON r.source_file = i.file_path)"""

KEYED_CTE = """keyed AS (
  SELECT * FROM parsed WHERE date IS NOT NULL AND ticker IS NOT NULL AND NOT rejected)"""

BARS_CTE = """bars AS (
  SELECT date, open, high, low, close, volume, ticker, name,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, source_file
  FROM keyed
  QUALIFY row_number() OVER (PARTITION BY date, ticker, source_file
      ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, name DESC NULLS LAST) = 1)"""

CLEAN_CTES = ",\n".join([FILE_INFO_CTE, PARSED_CTE, KEYED_CTE, BARS_CTE])


def features_cte(src: str = "bars", name: str = "features", a1: int = 10, a2: int = 20, v: int = 10,
                 t: float = 0.1, cols: tuple[str, str, str] = ("ma10", "ma20", "volatility_10d"),
                 order: str = "date, source_file") -> str:
    """Feature columns over `src` per ticker, rows ordered by `order`."""
    w = f"PARTITION BY ticker ORDER BY {order}"
    return f"""{name}_p AS (
  SELECT *, lag(close) OVER ({w}) AS prev_close FROM {src}),
{name}_r AS (
  SELECT *, (close - prev_close) / nullif(prev_close, 0) * 100 AS daily_return FROM {name}_p),
{name} AS (
  SELECT *,
         CASE WHEN daily_return > {t} THEN 'Uptrend' WHEN daily_return < -{t} THEN 'Downtrend'
              ELSE 'Neutral' END AS trend_label,
         avg(close) OVER ({w} ROWS {a1 - 1} PRECEDING) AS {cols[0]},
         avg(close) OVER ({w} ROWS {a2 - 1} PRECEDING) AS {cols[1]},
         stddev_samp(daily_return) OVER ({w} ROWS {v - 1} PRECEDING) AS {cols[2]}
  FROM {name}_r)"""


FEATURE_COLUMNS = (
    "date, open, high, low, close, volume, ticker, name, prev_close, daily_return, trend_label, "
    "ma10, ma20, volatility_10d, year, month, source_file"
)

FEATURES_CTES = CLEAN_CTES + ",\n" + features_cte()

CLEAN_BARS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM bars"

TREND_FEATURES_SQL = f"WITH {FEATURES_CTES}\nSELECT {FEATURE_COLUMNS} FROM features"

# Pending files and the split of clean bars into new and history rows.
CURRENT_FILES_CTE = """current_files AS (
  SELECT file_name, checksum, processed_date FROM file_log
  QUALIFY row_number() OVER (PARTITION BY file_name
      ORDER BY processed_date DESC, checksum DESC NULLS LAST) = 1)"""

PENDING_CTE = """pending AS (
  SELECT f.file_path, f.etag,
         CASE WHEN c.file_name IS NULL THEN 'new' ELSE 'changed' END AS status
  FROM feed_files f LEFT JOIN current_files c ON f.file_path = c.file_name
  WHERE c.file_name IS NULL OR c.checksum IS DISTINCT FROM f.etag)"""

RUN_CTES = ",\n".join([
    CLEAN_CTES,
    CURRENT_FILES_CTE,
    PENDING_CTE,
    """new_bars AS (SELECT * FROM bars WHERE source_file IN (SELECT file_path FROM pending))""",
    """hist_bars AS (SELECT * FROM bars WHERE source_file NOT IN (SELECT file_path FROM pending))""",
    """firsts AS (
  SELECT ticker, min(date) AS d0 FROM new_bars GROUP BY ticker),
first_new AS (
  SELECT n.ticker, n.date AS fd, min(n.source_file) AS fs FROM new_bars n
  JOIN firsts f ON n.ticker = f.ticker AND n.date = f.d0 GROUP BY n.ticker, n.date)""",
    """tail AS (
  SELECT h.ticker, h.date, h.source_file, h.close,
         CAST(row_number() OVER (PARTITION BY h.ticker ORDER BY h.date DESC, h.source_file DESC) AS INTEGER)
           AS rank
  FROM hist_bars h JOIN first_new f ON h.ticker = f.ticker
  WHERE h.date < f.fd OR (h.date = f.fd AND h.source_file < f.fs)
  QUALIFY rank <= 20)""",
])

INCREMENTAL_CTES = RUN_CTES + ",\n" + """series AS (
  SELECT ticker, date, source_file AS order_file, NULL::VARCHAR AS source_file, NULL::DOUBLE AS open,
         NULL::DOUBLE AS high, NULL::DOUBLE AS low, close, NULL::BIGINT AS volume, NULL::VARCHAR AS name,
         NULL::INTEGER AS year, NULL::INTEGER AS month, true AS is_history
  FROM tail
  UNION ALL
  SELECT ticker, date, source_file AS order_file, source_file, open, high, low, close, volume, name,
         year, month, false AS is_history
  FROM new_bars)""" + ",\n" + features_cte("series", "inc", order="date, order_file")

INCREMENTAL_FEATURES_SQL = (
    f"WITH {INCREMENTAL_CTES}\nSELECT {FEATURE_COLUMNS} FROM inc WHERE NOT is_history"
)

MONTH_ROWS_CTE = f"""month_rows AS (
  SELECT date, open, high, low, close, volume, ticker, name,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM (SELECT {parse_date('date_text')} AS date, {_nan('open')} AS open, {_nan('high')} AS high,
               {_nan('low')} AS low, {_nan('close')} AS close, volume, ticker, name
        FROM snapshot_rows) s
  WHERE date IS NOT NULL)"""

CURRENT_MONTHS_CTE = """current_months AS (
  SELECT year, month, checksum, processed_date FROM month_log
  QUALIFY row_number() OVER (PARTITION BY year, month
      ORDER BY processed_date DESC, checksum DESC NULLS LAST) = 1)"""

MONTHS_AFTER_CTE = """months_after AS (
  SELECT year, month, count(*) AS n_rows FROM month_rows
  WHERE year * 12 + month > coalesce((SELECT max(year * 12 + month) FROM month_log), -1)
  GROUP BY year, month)"""

RUN_TIME_SQL = "TIMESTAMP '2026-11-25 00:00:00'"

KEYS = "ticker, date, source_file"

DEDUPE_BARS_SQL = f"""WITH {FILE_INFO_CTE}, {PARSED_CTE}, {KEYED_CTE}
SELECT date, ticker, source_file, open, high, low, close, volume, name, n_copies
FROM (SELECT *, count(*) OVER (PARTITION BY date, ticker, source_file) AS n_copies FROM keyed)
QUALIFY row_number() OVER (PARTITION BY date, ticker, source_file
    ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, name DESC NULLS LAST) = 1"""

SORT_BARS_SQL = f"""WITH {CLEAN_CTES}
SELECT {KEYS}, row_number() OVER (ORDER BY ticker, date, source_file) AS position FROM bars"""

PARSE_BAR_TIME_SQL = f"""SELECT source_file, line_no, date_text, {parse_date('date_text')} AS date FROM feed_rows"""

DROP_INVALID_DATES_SQL = f"""WITH {FILE_INFO_CTE}, {PARSED_CTE}
SELECT source_file, count(*) FILTER (WHERE date IS NOT NULL) AS kept,
       count(*) FILTER (WHERE date IS NULL) AS dropped
FROM parsed GROUP BY source_file"""

INFER_TICKER_SQL = f"""WITH {FILE_INFO_CTE}
SELECT i.file_path, i.has_column, i.name_ticker,
       CASE WHEN i.has_column THEN 'column' WHEN i.name_ticker IS NOT NULL THEN 'file_name'
            ELSE 'rejected' END AS ticker_source
FROM file_info i JOIN feed_files f ON i.file_path = f.file_path WHERE f.header IS NOT NULL"""

NORMALIZE_COLUMNS_SQL = """WITH fields AS (
  SELECT file_path, CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position,
         unnest(string_split(header, ',')) AS raw_name
  FROM feed_files WHERE header IS NOT NULL),
canon AS (
  SELECT *, CASE WHEN lower(raw_name) IN ('date','open','high','low','close','volume','ticker','name')
                 THEN lower(raw_name) END AS c FROM fields)
SELECT file_path, position, raw_name,
       CASE WHEN c IS NOT NULL AND row_number() OVER (PARTITION BY file_path, c
                 ORDER BY (raw_name <> c), position) = 1 THEN c ELSE raw_name END AS column_name
FROM canon"""

TAG_LINEAGE_SQL = f"WITH {CLEAN_CTES}\nSELECT {KEYS}, false AS is_history FROM bars"

YEAR_MONTH_SQL = f"WITH {CLEAN_CTES}\nSELECT {KEYS}, year, month FROM bars"

CHECK_BAR_CONSTRAINTS_SQL = f"""WITH {FILE_INFO_CTE}, {PARSED_CTE},
dups AS (
  SELECT source_file, sum(n - 1) AS n FROM (
    SELECT source_file, date, ticker, count(*) AS n FROM parsed
    WHERE date IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY source_file),
rules AS (
  SELECT source_file, 'null_date' AS rule, count(*) FILTER (WHERE date IS NULL) AS n_rows
  FROM parsed GROUP BY source_file
  UNION ALL
  SELECT source_file, 'null_ticker', count(*) FILTER (WHERE has_column AND ticker IS NULL)
  FROM parsed GROUP BY source_file
  UNION ALL
  SELECT source_file, 'no_ticker', count(*) FILTER (WHERE rejected) FROM parsed GROUP BY source_file
  UNION ALL
  SELECT source_file, 'duplicate_key', n FROM dups)
SELECT source_file, rule, CAST(n_rows AS BIGINT) AS n_rows FROM rules WHERE n_rows > 0"""

QUARANTINE_FILES_SQL = f"""WITH {FILE_INFO_CTE}, {PARSED_CTE}
SELECT source_file, 'no_ticker' AS reason, count(*) AS n_rows FROM parsed WHERE rejected GROUP BY source_file"""

DUPLICATE_BAR_REPORT_SQL = f"""WITH {FILE_INFO_CTE}, {PARSED_CTE}, {KEYED_CTE}
SELECT date, ticker, source_file, count(*) AS n_copies,
       count(DISTINCT (open, high, low, close, volume, name)) AS n_versions
FROM keyed GROUP BY date, ticker, source_file HAVING count(*) > 1"""

CROSS_FILE_CONFLICTS_SQL = f"""WITH {CLEAN_CTES}
SELECT ticker, date, count(DISTINCT source_file) AS n_files, min(close) AS min_close, max(close) AS max_close
FROM bars GROUP BY ticker, date
HAVING count(DISTINCT source_file) >= 2 AND min(close) <> max(close)"""

HEADER_LAYOUTS_SQL = """SELECT header, count(*) AS n_files,
       list_contains(list_transform(string_split(header, ','), lambda x: lower(x)), 'ticker') AS has_ticker,
       list_contains(list_transform(string_split(header, ','), lambda x: lower(x)), 'name') AS has_name,
       CAST(len(string_split(header, ',')) AS INTEGER) AS n_fields
FROM feed_files WHERE header IS NOT NULL GROUP BY header"""

BAD_DATE_VALUES_SQL = f"""SELECT date_text, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM feed_rows WHERE ({parse_date('date_text')}) IS NULL GROUP BY date_text"""

TICKER_VARIANTS_SQL = f"""WITH {CLEAN_CTES}
SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS folded,
       count(DISTINCT ticker) AS n_spellings, count(*) AS n_rows
FROM bars GROUP BY folded HAVING count(DISTINCT ticker) >= 2"""

TICKER_COVERAGE_SQL = f"""WITH {CLEAN_CTES}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
       count(DISTINCT date) AS n_dates, count(DISTINCT source_file) AS n_files,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS n_null_close
FROM bars GROUP BY ticker"""

APPROX_DISTINCT_TICKERS_BY_MONTH_SQL = f"""WITH {CLEAN_CTES}
SELECT year, month, CAST(count(DISTINCT ticker) AS DOUBLE) AS n_tickers_est FROM bars GROUP BY year, month"""

PREV_CLOSE_SQL = f"WITH {FEATURES_CTES}\nSELECT {KEYS}, close, prev_close FROM features"
DAILY_RETURN_SQL = f"WITH {FEATURES_CTES}\nSELECT {KEYS}, daily_return FROM features"
TREND_LABEL_SQL = f"WITH {FEATURES_CTES}\nSELECT {KEYS}, daily_return, trend_label FROM features"
MOVING_AVERAGE_10_SQL = f"WITH {FEATURES_CTES}\nSELECT {KEYS}, ma10 FROM features"
MOVING_AVERAGE_20_SQL = f"WITH {FEATURES_CTES}\nSELECT {KEYS}, ma20 FROM features"
VOLATILITY_10D_SQL = f"WITH {FEATURES_CTES}\nSELECT {KEYS}, volatility_10d FROM features"

TREND_FEATURES_CUSTOM_SQL = (
    f"WITH {CLEAN_CTES},\n"
    + features_cte(a1=5, a2=50, v=20, t=0.5, cols=("ma_short", "ma_long", "volatility"))
    + f"\nSELECT {KEYS}, close, daily_return, trend_label, ma_short, ma_long, volatility FROM features"
)

FEATURE_VIEW = f"{KEYS}, close, prev_close, daily_return, trend_label, ma10, ma20, volatility_10d"

LATEST_FEATURES_PER_TICKER_SQL = f"""WITH {FEATURES_CTES}
SELECT {FEATURE_VIEW} FROM features
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, source_file DESC) = 1"""

MA_CROSSOVER_SIGNALS_SQL = f"""WITH {FEATURES_CTES},
g AS (SELECT {KEYS}, ma10, ma20,
             CASE WHEN abs(ma10 - ma20) <= 1e-12 * abs(ma20) THEN 0 ELSE ma10 - ma20 END AS d FROM features),
d AS (SELECT *, lag(d) OVER (PARTITION BY ticker ORDER BY date, source_file) AS pd FROM g)
SELECT {KEYS}, ma10, ma20,
       CASE WHEN pd <= 0 AND d > 0 THEN 'bullish' WHEN pd >= 0 AND d < 0 THEN 'bearish' END AS signal
FROM d WHERE d IS NOT NULL AND pd IS NOT NULL AND ((pd <= 0 AND d > 0) OR (pd >= 0 AND d < 0))"""

LABEL_TRANSITION_COUNTS_SQL = f"""WITH {FEATURES_CTES},
p AS (SELECT ticker, lag(trend_label) OVER (PARTITION BY ticker ORDER BY date, source_file) AS from_label,
             trend_label AS to_label FROM features)
SELECT ticker, from_label, to_label, count(*) AS n FROM p WHERE from_label IS NOT NULL GROUP BY ALL"""

FEATURES_BY_DATE_RANGE_SQL = f"""WITH {FEATURES_CTES}
SELECT {KEYS}, close, daily_return, trend_label, ma10, ma20, volatility_10d FROM features
WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2020-04-01 00:00:00'"""

FEATURES_BY_MONTH_SQL = f"""WITH {FEATURES_CTES}
SELECT {KEYS}, close, daily_return, trend_label, ma10, ma20, volatility_10d FROM features
WHERE year = 2021 AND month = 3"""

FEATURES_BY_TREND_SQL = f"""WITH {FEATURES_CTES}
SELECT {KEYS}, close, daily_return, trend_label FROM features WHERE trend_label = 'Downtrend'"""

TREND_SUMMARY_SQL = f"""WITH {FEATURES_CTES}
SELECT ticker, year, month, trend_label, count(*) AS n_rows, avg(daily_return) AS avg_return
FROM features GROUP BY ALL"""

MONTHLY_TREND_MIX_SQL = f"""WITH {FEATURES_CTES}
SELECT year, month, count(*) FILTER (WHERE trend_label = 'Uptrend') AS n_up,
       count(*) FILTER (WHERE trend_label = 'Downtrend') AS n_down,
       count(*) FILTER (WHERE trend_label = 'Neutral') AS n_neutral,
       count(*) FILTER (WHERE trend_label = 'Uptrend') / count(*) AS up_share
FROM features GROUP BY year, month"""

TOP_MOVERS_BY_DAY_SQL = f"""WITH {FEATURES_CTES},
per AS (SELECT date, ticker, max(daily_return) AS daily_return FROM features
        WHERE daily_return IS NOT NULL GROUP BY date, ticker)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, ticker) AS INTEGER) AS rank,
       ticker, daily_return
FROM per QUALIFY rank <= 5"""

VOLATILITY_LEADERS_BY_MONTH_SQL = f"""WITH {FEATURES_CTES},
per AS (SELECT year, month, ticker, avg(volatility_10d) AS mean_vol FROM features
        WHERE volatility_10d IS NOT NULL GROUP BY ALL)
SELECT year, month,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY mean_vol DESC, ticker) AS INTEGER) AS rank,
       ticker, mean_vol
FROM per QUALIFY rank <= 3"""

TICKER_RETURN_PROFILE_SQL = f"""WITH {FEATURES_CTES}
SELECT ticker, count(*) AS n_bars, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return,
       count(*) FILTER (WHERE trend_label = 'Uptrend') AS n_up,
       count(*) FILTER (WHERE trend_label = 'Downtrend') AS n_down,
       count(*) FILTER (WHERE trend_label = 'Neutral') AS n_neutral,
       min(close) AS min_close, max(close) AS max_close
FROM features GROUP BY ticker"""

LEDGER_SCAN_FILES_SQL = f"WITH {CURRENT_FILES_CTE}\nSELECT * FROM current_files"

PENDING_FILES_SQL = f"WITH {CURRENT_FILES_CTE}, {PENDING_CTE}\nSELECT * FROM pending"

STALE_LEDGER_ENTRIES_SQL = f"""WITH {CURRENT_FILES_CTE}
SELECT * FROM current_files WHERE file_name NOT IN (SELECT file_path FROM feed_files)"""

LATE_ARRIVALS_SQL = f"""WITH {CURRENT_FILES_CTE}, {PENDING_CTE},
listed AS (
  SELECT f.*, nullif(regexp_extract(f.file_path, '(?:^|/)(\\d{{4}}-\\d{{2}})(?:/|$)', 1), '') AS period
  FROM feed_files f),
mark AS (
  SELECT max(CAST(split_part(period, '-', 1) AS INTEGER) * 12 + CAST(split_part(period, '-', 2) AS INTEGER)) AS m
  FROM listed l JOIN current_files c ON l.file_path = c.file_name AND l.etag = c.checksum)
SELECT l.file_path, CAST(split_part(l.period, '-', 1) AS INTEGER) AS year,
       CAST(split_part(l.period, '-', 2) AS INTEGER) AS month, l.received_at
FROM listed l JOIN pending p ON l.file_path = p.file_path
WHERE CAST(split_part(l.period, '-', 1) AS INTEGER) * 12 + CAST(split_part(l.period, '-', 2) AS INTEGER)
      < (SELECT m FROM mark)"""

DISTINCT_TICKERS_SQL = f"WITH {RUN_CTES}\nSELECT ticker, count(*) AS n_rows FROM new_bars GROUP BY ticker"

HISTORY_FOR_TICKERS_SQL = f"""WITH {RUN_CTES}
SELECT {KEYS}, close FROM hist_bars WHERE ticker IN (SELECT ticker FROM new_bars)"""

LOOKBACK_TAIL_SQL = f"WITH {RUN_CTES}\nSELECT {KEYS}, close, rank FROM tail"

HISTORY_DEPTH_SQL = f"""WITH {RUN_CTES}
SELECT t.ticker, CAST(count(h.ticker) AS INTEGER) AS n_history,
       CASE WHEN count(h.ticker) > 0 THEN 'warm' ELSE 'cold' END AS start
FROM (SELECT DISTINCT ticker FROM new_bars) t LEFT JOIN tail h ON t.ticker = h.ticker GROUP BY t.ticker"""

UNION_HISTORY_SQL = f"""WITH {RUN_CTES}
SELECT ticker, date, NULL::VARCHAR AS source_file, NULL::DOUBLE AS open, close, NULL::BIGINT AS volume,
       true AS is_history FROM tail
UNION ALL
SELECT ticker, date, source_file, open, close, volume, false FROM new_bars"""

DROP_HISTORY_SQL = f"""WITH {INCREMENTAL_CTES}
SELECT {KEYS}, prev_close, daily_return, trend_label, ma10, ma20, volatility_10d FROM inc WHERE NOT is_history"""

REPLAY_CHANGED_MONTHS_SQL = f"""WITH {RUN_CTES}, {features_cte()}
SELECT {', '.join('x.' + c.strip() for c in FEATURE_COLUMNS.split(','))}
FROM features x JOIN first_new f ON x.ticker = f.ticker
WHERE x.date > f.fd OR (x.date = f.fd AND x.source_file >= f.fs)"""

LEDGER_SCAN_MONTHS_SQL = f"WITH {CURRENT_MONTHS_CTE}\nSELECT * FROM current_months"

HIGH_WATER_MONTH_SQL = """SELECT year, month FROM month_log ORDER BY year DESC, month DESC LIMIT 1"""

MONTHS_AFTER_SQL = f"WITH {MONTH_ROWS_CTE}, {MONTHS_AFTER_CTE}\nSELECT * FROM months_after"

NEXT_MONTH_SQL = f"""WITH {MONTH_ROWS_CTE}, {MONTHS_AFTER_CTE}
SELECT year, month, CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS rank
FROM months_after QUALIFY rank <= 3"""

MONTH_SLICE_SQL = f"WITH {MONTH_ROWS_CTE}\nSELECT * FROM month_rows WHERE year = 2026 AND month = 7"

PERIOD_KEY_SQL = f"""WITH {MONTH_ROWS_CTE}
SELECT year, month, printf('%04d-%02d', year, month) AS period, printf('%04d-%02d', year, month) || '.csv'
         AS object_key, year AS year_back, month AS month_back
FROM (SELECT DISTINCT year, month FROM month_rows)"""

PENDING_MONTHS_SQL = f"""WITH {MONTH_ROWS_CTE}, {CURRENT_MONTHS_CTE}
SELECT m.year, m.month, CASE WHEN c.year IS NULL THEN 'new' ELSE 'changed' END AS status
FROM (SELECT DISTINCT year, month FROM month_rows) m
LEFT JOIN current_months c ON m.year = c.year AND m.month = c.month"""

UPSERT_MONTH_LEDGER_SQL = f"""WITH {MONTH_ROWS_CTE}, {MONTHS_AFTER_CTE},
nxt AS (SELECT year, month FROM months_after ORDER BY year, month LIMIT 3),
log AS (
  SELECT year, month, checksum, processed_date::TIMESTAMP AS processed_date FROM month_log
  UNION ALL
  SELECT year, month, printf('%04d-%02d', year, month), {RUN_TIME_SQL} FROM nxt)
SELECT year, month, checksum, processed_date FROM log
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY processed_date DESC, checksum DESC NULLS LAST) = 1"""

UPSERT_FILE_LEDGER_SQL = f"""WITH {FILE_INFO_CTE}, {PARSED_CTE}, {CURRENT_FILES_CTE}, {PENDING_CTE},
rejected AS (SELECT DISTINCT source_file FROM parsed WHERE rejected),
log AS (
  SELECT file_name, checksum, processed_date::TIMESTAMP AS processed_date FROM file_log
  UNION ALL
  SELECT file_path, etag, {RUN_TIME_SQL} FROM pending WHERE file_path NOT IN (SELECT source_file FROM rejected))
SELECT file_name, checksum, processed_date FROM log
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY processed_date DESC, checksum DESC NULLS LAST) = 1"""

# Jobs whose result equals a plain query over the tables.
REBUILD_FEATURE_TABLE_SQL = TREND_FEATURES_SQL
TRANSFORM_PENDING_FILES_SQL = TREND_FEATURES_SQL
WAREHOUSE_SCAN_SQL = LOOKBACK_TAIL_SQL

WAREHOUSE_APPEND_SQL = f"""WITH {FEATURES_CTES}
SELECT date, ticker, source_file, close, prev_close, daily_return, trend_label, ma10, ma20, volatility_10d,
       year, month FROM features"""

STREAMING_TREND_FEATURES_SQL = f"""WITH {FEATURES_CTES}
SELECT date, ticker, source_file, close, prev_close, daily_return, trend_label, ma10, ma20, volatility_10d
FROM features"""

NEXT_MONTHS_CTE = """next_months AS (
  SELECT year, month, CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS rank FROM months_after)"""

INGEST_NEXT_MONTH_SQL = f"""WITH {MONTH_ROWS_CTE}, {MONTHS_AFTER_CTE}, {NEXT_MONTHS_CTE}
SELECT r.date, r.open, r.high, r.low, r.close, r.volume, r.ticker, r.name, r.year, r.month
FROM month_rows r JOIN next_months n ON r.year = n.year AND r.month = n.month WHERE n.rank = 1"""

CATCH_UP_MONTHS_SQL = f"""WITH {MONTH_ROWS_CTE}, {MONTHS_AFTER_CTE}, {NEXT_MONTHS_CTE}
SELECT m.year, m.month, m.n_rows, n.rank AS round
FROM months_after m JOIN next_months n ON m.year = n.year AND m.month = n.month"""

WRITE_MONTH_CHUNKS_SQL = f"""WITH {MONTH_ROWS_CTE}, {MONTHS_AFTER_CTE}, {NEXT_MONTHS_CTE}
SELECT r.date, r.open, r.high, r.low, r.close, r.volume, r.ticker, r.name, r.year, r.month
FROM month_rows r JOIN next_months n ON r.year = n.year AND r.month = n.month WHERE n.rank <= 3"""

PUBLISH_IF_ABSENT_SQL = f"""WITH {MONTH_ROWS_CTE}
SELECT m.year, m.month,
       CASE WHEN EXISTS (SELECT 1 FROM month_log l WHERE l.year = m.year AND l.month = m.month)
            THEN 'skipped' ELSE 'published' END AS action
FROM (SELECT DISTINCT year, month FROM month_rows) m"""

LAND_SNAPSHOT_SQL = "SELECT date_text, open, high, low, close, volume, ticker, name FROM snapshot_rows"
READ_SNAPSHOT_SQL = LAND_SNAPSHOT_SQL

READ_RAW_FILES_SQL = """SELECT DISTINCT r.source_file, r.line_no, r.date_text, r.open, r.high, r.low, r.close,
       r.volume, r.ticker, r.name
FROM feed_rows r JOIN feed_files f ON r.source_file = f.file_path"""

LIST_RAW_FILES_SQL = """SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, size_bytes
FROM feed_files WHERE file_path LIKE '%.csv'"""

EVOLVE_LEDGER_SCHEMA_SQL = """SELECT year, month, NULL::VARCHAR AS checksum, processed_date FROM month_log"""

TICKER_GAPS_SQL = f"""WITH {CLEAN_CTES},
days AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM bars),
cal AS (SELECT day, row_number() OVER (ORDER BY day) AS ix FROM days),
per AS (SELECT ticker, min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day,
               count(DISTINCT CAST(date AS DATE)) AS bar_days FROM bars GROUP BY ticker)
SELECT p.ticker, p.first_day, p.last_day, c1.ix - c0.ix + 1 AS trading_days, p.bar_days,
       c1.ix - c0.ix + 1 - p.bar_days AS missing_days
FROM per p JOIN cal c0 ON p.first_day = c0.day JOIN cal c1 ON p.last_day = c1.day
WHERE c1.ix - c0.ix + 1 - p.bar_days > 0"""

BACKFILL_HISTORY_SQL = f"""WITH {MONTH_ROWS_CTE},
keyed AS (SELECT *, printf('%04d-%02d.csv', year, month) AS source_file FROM month_rows WHERE ticker IS NOT NULL),
{BARS_CTE},
{features_cte()}
SELECT {FEATURE_COLUMNS} FROM features"""
