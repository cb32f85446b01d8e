WITH candles AS (FROM {{forward_cents}} WHERE age <= 60),
lists AS (
    SELECT symbol, max(tradedate) AS tradedate, arg_max(hfq, tradedate) AS hfq,
           list(c ORDER BY tradedate) AS series, list(c ORDER BY tradedate DESC)[1:20] AS newest
    FROM candles GROUP BY symbol),
charts AS (
    SELECT *, {{macd_recursion}} AS m, list_sum(newest) AS total, len(newest) AS k
    FROM lists
    LEFT JOIN (SELECT DISTINCT symbol, tradedate, true AS bearish FROM {{candle_families}}
               WHERE direction = -1) USING (symbol, tradedate)),
held AS (
    SELECT *, round(100 * coalesce(buy_price_hfq, buy_price))::HUGEINT AS base,
           round(if(atr_pct_buy > 0, atr_pct_buy, 0.03) * 1e12)::HUGEINT AS atr,
           (SELECT max(tradedate) FROM stock_prices) - buy_date AS days
    FROM virtual_portfolio)
SELECT account_id, symbol, newest[1] / 100 AS last_close, total / k / 100 AS ma20,
       if(base > 0, 100 * (hfq - base) / base, 0) AS pnl_pct,
       if(base > 0 AND (hfq - base) * 1000000000000 <= -2 * atr * base, 1, 0)
           + if(newest[1] * k < total, 2, 0) + if(days >= 200, 4, 0)
           + if(total > 0 AND newest[1] * k < total AND total < newest[2] * k, 8, 0)
           + if(bearish, 16, 0) + if(len(series) > 30 AND m.hist < m.hist_1, 32, 0) AS reason
FROM held JOIN charts USING (symbol)
WHERE days > 0
