SELECT * REPLACE (coalesce(n_current, 0) AS n_current, coalesce(current_volume, 0) AS current_volume)
FROM (SELECT file_name, count(*) FILTER (verdict = 'ok') AS n_ok,
             count(*) FILTER (verdict <> 'ok') AS n_rejected, min(tradedate) AS first_date,
             max(tradedate) AS last_date
      FROM {{parse_csv_bars}} JOIN csv_lines USING (line_seq) WHERE data_line <> '' GROUP BY file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_current, sum(volume) AS current_volume
           FROM {{latest_csv_bars}} GROUP BY file_name) USING (file_name)
