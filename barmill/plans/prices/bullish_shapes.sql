-- Part: the five bullish shapes on the table called candles.
SELECT symbol, tradedate, rising_sun, counterattack, three_up, low_propeller, rounded_bottom,
       len(found)::INT AS bull_score,
       if(found = [], 'none', array_to_string(found[1:3], ' | ')) AS kline_pattern
FROM (
    SELECT *,
           len(cs) >= 3 AND cs[-2] < os[-2] AND 100 * abs(os[-2] - cs[-2]) > 3 * cs[-2] AS dropped,
           dropped AND o > cs[-2] AND c > os[-2] AS rising_sun,
           dropped AND o < cs[-2] AND cs[-2] > 0 AND 1000 * abs(c - cs[-2]) < 5 * cs[-2] AS counterattack,
           len(cs) >= 3 AND c > o AND cs[-2] > os[-2] AND cs[-3] > os[-3]
               AND c > cs[-2] AND cs[-2] > cs[-3] AS three_up,
           c <> o AND 2 * (h - greatest(o, c)) > 3 * abs(c - o) AND 2 * (least(o, c) - l) > 3 * abs(c - o)
               AND c * len(ten) < list_sum(ten) AS low_propeller,
           len(cs) = 15 AND list_position(cs, list_min(cs)) BETWEEN 4 AND 12
               AND 20 * cs[1] > 21 * list_min(cs) AND 20 * c > 21 * list_min(cs) AS rounded_bottom,
           list_where(['rising_sun', 'counterattack', 'three_up', 'low_propeller', 'rounded_bottom'],
                      [rising_sun, counterattack, three_up, low_propeller, rounded_bottom]) AS found
    FROM (
        SELECT *, list(c) OVER (w ROWS 14 PRECEDING) AS cs, list(c) OVER (w ROWS 9 PRECEDING) AS ten,
               list(o) OVER (w ROWS 2 PRECEDING) AS os
        FROM candles
        WINDOW w AS (PARTITION BY symbol ORDER BY tradedate)))
