-- Part: the trade of every filled signal under each row of the table called settings.
WITH candles AS MATERIALIZED (SELECT *, raw_close AS quote FROM {{adjusted_cents}}
                              JOIN {{trading_days}} USING (tradedate)),
charts AS MATERIALIZED (
    SELECT symbol, tradedate, c,
           if(c * len(newest) < list_sum(newest), 2, 0)
               + if(c * len(newest) < list_sum(newest) AND list_sum(newest) > 0
                    AND list_sum(newest) < newest[2] * len(newest), 8, 0) AS trend_bits,
           if(shortest <= len(series), 16, 0) + if(len(series) > 30 AND m.hist < m.hist_1, 32, 0)
               AS extra_bits
    FROM (SELECT *, list_reverse(series)[1:20] AS newest, {{macd_recursion}} AS m
          FROM (SELECT *, list(c) OVER (
                    PARTITION BY symbol ORDER BY tradedate RANGE INTERVAL 60 DAYS PRECEDING) AS series
                FROM candles))
    LEFT JOIN (SELECT symbol, tradedate, min(if(pattern IN ('star', 'three_line'), 3, 2)) AS shortest
               FROM {{candle_families}} WHERE direction = -1 GROUP BY ALL) USING (symbol, tradedate)),
orders AS (
    SELECT *, list_transform(
                  [[quote * (4 * tr_n * c - (4 * alpha)::INT * tr_sum), 4 * tr_n * c], [quote * 99, 100]],
                  lambda q: list_reduce(q, lambda n, d: {{quotient_half_even}})) AS limits
    FROM (SELECT symbol, tradedate AS signal_date, day_no AS signal_no, quote, c, tr_n, tr_sum, atr_pct,
                 signal_strength, unnest((SELECT list(s) FROM settings s), recursive := true)
          FROM {{scored_signals}} JOIN {{screen_conditions}} USING (symbol, tradedate))),
entries AS MATERIALIZED (
    SELECT *, list_reduce([price * num, den], lambda n, d: {{quotient_half_even}}) AS base,
           row_number() OVER () AS trade_id
    FROM (
        SELECT alpha, beta, valid_days, max_hold_days, extra_exits, o.symbol, signal_date, atr_pct, num, den,
               tradedate AS entry_date, if(limits[1] > 0, limits[1], limits[2]) AS planned,
               CASE WHEN planned > 0 AND planned >= raw_low THEN planned
                    WHEN signal_strength >= 2 AND raw_open > 0 AND 100 * raw_open <= 102 * o.quote
                        THEN raw_open END AS price
        FROM (SELECT *, signal_no + unnest(range(1, valid_days + 1)) AS day_no FROM orders) o
        JOIN candles USING (symbol, day_no))
    WHERE price IS NOT NULL
    QUALIFY entry_date = min(entry_date) OVER (
        PARTITION BY alpha, beta, valid_days, max_hold_days, extra_exits, symbol, signal_date)),
exits AS (
    SELECT trade_id, min(tradedate) AS exit_date, arg_min(reason, tradedate) AS exit_reason,
           arg_min(c, tradedate) AS exit_cents
    FROM (
        SELECT trade_id, tradedate, c,
               trend_bits + if(extra_exits, extra_bits, 0) + if(tradedate - entry_date >= max_hold_days, 4, 0)
                   + if(base > 0 AND (c - base)::BIGINT * 10000 <= -beta * round(atr_pct * 10000) * base::BIGINT,
                        1, 0) AS reason
        FROM entries e JOIN charts b ON b.symbol = e.symbol AND b.tradedate > e.entry_date)
    WHERE reason > 0 GROUP BY trade_id)
SELECT alpha, beta, valid_days, max_hold_days, extra_exits, symbol, signal_date, entry_date,
       price / 100 AS entry_price, base / 100 AS entry_price_hfq, exit_date, exit_reason,
       exit_cents / 100 AS exit_price_hfq,
       if(base > 0, (exit_cents * 9990 - base * 10005) / (base * 10005), NULL) AS net_return
FROM entries LEFT JOIN exits USING (trade_id)
