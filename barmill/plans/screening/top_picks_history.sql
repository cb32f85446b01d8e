WITH picked AS (
    SELECT *, (row_number() OVER (PARTITION BY signal_date ORDER BY total_score DESC, symbol))::INT
                  AS pick_rank,
           count(*) OVER (PARTITION BY signal_date) AS n_signals
    FROM {{signal_history}} JOIN {{trading_days}} ON tradedate = signal_date
    QUALIFY pick_rank <= 20),
starts AS (
    SELECT symbol, day_no FROM picked p
    WHERE NOT EXISTS (FROM picked q WHERE q.symbol = p.symbol AND q.day_no = p.day_no - 1))
SELECT signal_date, pick_rank, p.symbol, total_score, planned_buy_price, n_signals,
       (p.day_no - s.day_no + 1)::INT AS streak
FROM picked p ASOF JOIN starts s ON p.symbol = s.symbol AND p.day_no >= s.day_no
