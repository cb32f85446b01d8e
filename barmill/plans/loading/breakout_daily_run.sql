WITH bars AS (
    SELECT *, round(close * 1e8)::HUGEINT AS c, round(volume * 100)::HUGEINT AS v
    FROM {{incremental_fetch_load}} WHERE series = 'qfq'),
totals AS (
    SELECT *, sum(c) OVER w AS c_sum, count(c) OVER w AS c_n, sum(v) OVER w AS v_sum,
           count(v) OVER w AS v_n, lag(c, 20) OVER (PARTITION BY code ORDER BY bar_date) AS c_old
    FROM bars WINDOW w AS (PARTITION BY code ORDER BY bar_date ROWS 19 PRECEDING)),
scored AS (
    SELECT code, bar_date, close,
           list_reduce([(c - c_old) * 10000, c_old], lambda n, d: {{quotient_half_away}}) / 100
               AS momentum_pct,
           list_reduce([v * v_n * 100, nullif(v_sum, 0)], lambda n, d: {{quotient_half_away}}) / 100
               AS volume_ratio,
           round(amount::DECIMAL(30, 4) * 0.000001, 2)::DOUBLE AS amount_m
    FROM totals
    WHERE bar_date = (SELECT max(bar_date) FROM bars) AND c * c_n > c_sum AND 2 * v * v_n > 3 * v_sum
      AND amount > 30000000 AND c_old > 0)
SELECT (row_number() OVER (ORDER BY momentum_pct DESC, code))::INT AS pick_rank, * FROM scored
QUALIFY pick_rank <= 15
