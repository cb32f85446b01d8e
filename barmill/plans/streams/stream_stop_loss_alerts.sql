SELECT account_id, symbol, tradedate AS alert_date, c / 100 AS price, 100 * (c - base) / base AS pnl_pct,
       -200 * atr AS stop_pct
FROM (SELECT *, round(100 * coalesce(buy_price_hfq, buy_price))::HUGEINT AS base,
             if(atr_pct_buy > 0, atr_pct_buy, 0.03) AS atr
      FROM virtual_portfolio)
JOIN {{adjusted_cents}} USING (symbol)
WHERE base > 0 AND tradedate > buy_date
  AND (c - base) * 1000000000000 <= -2 * round(atr * 1e12)::HUGEINT * base
QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY tradedate) = 1
