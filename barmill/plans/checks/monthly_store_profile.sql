SELECT date_trunc('month', tradedate)::DATE AS month_start, count(DISTINCT tradedate)::INT AS n_dates,
       min(tradedate) AS earliest_date, max(tradedate) AS latest_date, count(*) AS n_rows,
       count(DISTINCT symbol) AS n_symbols, count(*) FILTER (volume > 0) AS volume_ok,
       count(*) FILTER (adjclose > 0) AS adjclose_ok, coalesce(avg(close), 0) AS avg_close,
       coalesce(avg(volume), 0) AS avg_volume
FROM {{sync_recent_window}}
GROUP BY month_start
