SELECT symbol, count(*) AS n_bars, min(tradedate) AS first_date, max(tradedate) AS last_date,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS bad_price,
       count(*) FILTER (high < open OR high < close OR high < low OR low > open OR low > close) AS bad_range,
       count(*) FILTER (adjclose IS NULL OR adjclose <= 0) AS no_adjclose,
       count(*) FILTER (volume IS NULL OR volume <= 0) AS no_volume,
       max(day_no) - min(day_no) + 1 - count(*) AS missing_days, coalesce(max(step) - 1, 0) AS longest_gap
FROM (SELECT *, lead(day_no) OVER (PARTITION BY symbol ORDER BY tradedate) - day_no AS step
      FROM stock_prices JOIN {{trading_days}} USING (tradedate))
GROUP BY symbol
