WITH next_days AS (
    SELECT signal_date, tradedate, row_number() OVER (PARTITION BY signal_date ORDER BY tradedate) AS wait
    FROM (SELECT DISTINCT signal_date FROM pending_orders) JOIN {{trading_days}} ON tradedate > signal_date),
fills AS (
    SELECT account_id, symbol, signal_date, tradedate,
           planned_buy_price > 0 AND planned_buy_price >= low AS touched,
           if(touched, planned_buy_price, open) AS fill_price
    FROM pending_orders JOIN next_days USING (signal_date) JOIN stock_prices USING (symbol, tradedate)
    WHERE wait <= 2 AND (touched OR (signal_strength >= 2 AND open > 0
        AND open::DECIMAL(30, 2) <= 1.02 * coalesce(signal_close, planned_buy_price)::DECIMAL(30, 2)))
    QUALIFY row_number() OVER (PARTITION BY account_id, symbol, signal_date ORDER BY tradedate) = 1)
SELECT account_id, symbol, signal_date,
       CASE WHEN touched THEN 'touch' WHEN NOT touched THEN 'strong_open'
            WHEN signal_date IN (SELECT signal_date FROM next_days WHERE wait = 3) THEN 'expired'
            ELSE 'pending' END AS outcome,
       tradedate AS fill_date, fill_price
FROM pending_orders LEFT JOIN fills USING (account_id, symbol, signal_date)
