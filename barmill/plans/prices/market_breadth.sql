SELECT tradedate, coalesce(segment, 'all') AS board, count(*) AS n_bars,
       count(*) FILTER (price > before) AS n_up, count(*) FILTER (price < before) AS n_down,
       count(*) FILTER (above) AS n_above_ma20, coalesce(sum(amount), 0) AS total_amount
FROM (
    SELECT *, board AS segment, lag(price) OVER (PARTITION BY symbol ORDER BY tradedate) AS before,
           price * count(*) OVER w > sum(price) OVER w AS above
    FROM {{adjusted_prices}} JOIN {{stored_boards}} USING (symbol)
    WHERE symbol <> '000001.SH'
    WINDOW w AS (PARTITION BY symbol ORDER BY tradedate ROWS 19 PRECEDING))
GROUP BY tradedate, ROLLUP (segment)
