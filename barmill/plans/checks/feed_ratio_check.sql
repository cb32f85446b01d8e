SELECT year(bar_time)::INT AS bar_year, count(*) AS n_rows,
       median(adjclose::DOUBLE / close::DOUBLE) AS median_ratio, median_ratio < 1 AS suspicious
FROM (SELECT DISTINCT ON (ingest_seq) * FROM feature_bars)
WHERE bar_time IS NOT NULL AND isfinite(adjclose) AND isfinite(close) AND close <> 0
GROUP BY bar_year
