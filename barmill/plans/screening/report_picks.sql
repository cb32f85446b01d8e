SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY total_score DESC, symbol))::INT AS pick_rank,
       symbol, code, board, close, planned_buy_price, printf('%.2f%%', 100 * atr_pct) AS atr_text,
       kline_pattern, texts[1] AS ret_5d_text, texts[2] AS ret_20d_text
FROM (
    SELECT * EXCLUDE (pick_rank), unnest(['all', 'no_growth']) AS list_name,
           list_transform([ret_5d, ret_20d], lambda r: printf(
               '%s%.1f%%', if(r < 0, '-', '+'), round_even(round(abs(r) * 1000, 8), 0) / 10)) AS texts
    FROM {{daily_signal_screen}} JOIN {{stored_boards}} USING (symbol))
WHERE list_name = 'all' OR NOT regexp_matches(symbol, '^(300|301|688)')
QUALIFY pick_rank <= 20
