SELECT *, close / lag(close) OVER (PARTITION BY symbol, period_type ORDER BY period_start) - 1
              AS period_return
FROM (
    SELECT symbol, period_type, date_trunc(period_type, tradedate)::DATE AS period_start,
           max(tradedate) AS last_date, count(*) AS n_bars, first(open ORDER BY tradedate) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY tradedate) AS close,
           sum(volume) AS volume, sum(amount) AS amount
    FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM {{back_adjusted_bars}})
    SEMI JOIN (FROM stock_prices WHERE adjclose > 0) USING (symbol, tradedate)
    WHERE least(open, high, low, close) > 0
    GROUP BY ALL)
