-- A bar is logged by the first sync whose window holds it; later syncs find it unchanged.
WITH windows AS (
    SELECT target, cal_date AS tradedate
    FROM (VALUES (DATE '2025-05-30'), (DATE '2025-06-30')) runs(target)
    JOIN trade_calendar ON cal_date <= target
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY cal_date DESC) <= 150),
delivered AS (
    SELECT symbol, tradedate, [high, low, open, close, adjclose, volume, amount] AS fed,
           max(tradedate) OVER (PARTITION BY target) AS delivered_through
    FROM {{clean_feed_bars}} JOIN windows USING (tradedate)
    QUALIFY target = min(target) OVER (PARTITION BY symbol, tradedate))
SELECT 'feed' AS source, delivered_through, date_trunc('month', tradedate)::DATE AS month_start,
       count(*) FILTER (held IS NULL) AS n_added,
       count(*) FILTER (held IS NOT NULL AND held IS DISTINCT FROM fed) AS n_revised,
       count(*) FILTER (held IS NOT DISTINCT FROM fed) AS n_confirmed
FROM delivered
LEFT JOIN (SELECT symbol, tradedate, [high, low, open, close, adjclose, volume, amount] AS held
           FROM stock_prices) USING (symbol, tradedate)
GROUP BY ALL
