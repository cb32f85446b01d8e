WITH candles AS (SELECT *, c AS quote FROM {{forward_cents}} WHERE age <= 120)
SELECT *, (row_number() OVER (ORDER BY total_score DESC, symbol))::INT AS pick_rank
FROM {{scored_signals}}
WHERE tradedate = (SELECT max(tradedate) FROM stock_prices)
