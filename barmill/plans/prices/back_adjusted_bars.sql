SELECT symbol, tradedate, num / den AS ratio, o / 100 AS open, h / 100 AS high, l / 100 AS low,
       c / 100 AS close, volume, amount
FROM {{adjusted_cents}}
