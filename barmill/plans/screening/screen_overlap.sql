SELECT tradedate, count(*) FILTER (signal AND breakout) AS n_both,
       count(*) - count(breakout) AS n_signal_only, count(*) - count(signal) AS n_breakout_only,
       n_both / count(*) AS overlap,
       coalesce(string_agg(symbol, ',' ORDER BY symbol) FILTER (signal AND breakout), '') AS common_symbols
FROM (SELECT signal_date AS tradedate, symbol, true AS signal FROM {{top_picks_history}})
FULL JOIN (SELECT tradedate, symbol, true AS breakout FROM {{breakout_history}}) USING (tradedate, symbol)
GROUP BY tradedate
