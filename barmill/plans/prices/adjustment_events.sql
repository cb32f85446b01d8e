SELECT symbol, tradedate, previous_date, num / den AS factor, old_num / old_den AS previous_factor,
       factor / previous_factor - 1 AS factor_change
FROM (
    SELECT *, lag(tradedate) OVER w AS previous_date, lag(num) OVER w AS old_num,
           lag(den) OVER w AS old_den
    FROM (SELECT *, round(adjclose * 100)::HUGEINT AS num, round(close * 100)::HUGEINT AS den
          FROM stock_prices WHERE close > 0 AND adjclose > 0)
    WINDOW w AS (PARTITION BY symbol ORDER BY tradedate))
WHERE 100 * num * old_den NOT BETWEEN 99 * old_num * den AND 101 * old_num * den
