SELECT symbol, tradedate, ma20, std20, ma20 - 2 * std20 AS lower_band, ma20 + 2 * std20 AS upper_band,
       4 * std20 AS band_width,
       CASE WHEN std20 > 0 THEN (c / 100 - lower_band) / band_width ELSE 0 END AS band_position
FROM (
    SELECT *, count(*) OVER w AS n, sum(c) OVER w AS total, total / n / 100 AS ma20,
           sqrt((n * sum(c * c) OVER w - total * total) / nullif(n * (n - 1), 0)) / 100 AS std20
    FROM {{adjusted_cents}}
    WINDOW w AS (PARTITION BY symbol ORDER BY tradedate ROWS 19 PRECEDING))
