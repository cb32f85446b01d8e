SELECT business_date, count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay = 0) AS n_on_time,
       count(*) FILTER (delay > 0) AS n_late, count(*) FILTER (bar_time IS NULL) AS n_undated,
       max(delay)::INT AS max_delay_days
FROM (
    SELECT DISTINCT ON (ingest_seq) bar_time, received_at + INTERVAL 8 HOURS AS there,
           there::DATE - (hour(there) < 16)::INT AS business_date, business_date - bar_time::DATE AS delay
    FROM feature_bars)
GROUP BY business_date
