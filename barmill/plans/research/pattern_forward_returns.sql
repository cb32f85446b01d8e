WITH occurrences AS (
    FROM {{candle_pattern_scan}}
    UNION ALL
    SELECT symbol, tradedate, pattern, 1 FROM {{bullish_patterns}}
    UNPIVOT (found FOR pattern IN (rising_sun, counterattack, three_up, low_propeller, rounded_bottom))
    WHERE found
    UNION ALL
    SELECT symbol, tradedate, 'all_bars', 0 FROM stock_prices),
ahead AS (
    SELECT symbol, tradedate, c, unnest([1, 5, 20]) AS horizon, unnest(closes) AS later
    FROM (SELECT *, [lead(c, 1) OVER w, lead(c, 5) OVER w, lead(c, 20) OVER w] AS closes
          FROM {{adjusted_cents}} WINDOW w AS (PARTITION BY symbol ORDER BY tradedate)))
SELECT pattern, direction, horizon, count(*) AS n_cases, avg(later / c - 1) AS mean_return,
       median(later / c - 1) AS median_return, avg((later > c)::INT) AS up_share
FROM occurrences JOIN ahead USING (symbol, tradedate)
WHERE c > 0 AND later > 0
GROUP BY ALL
