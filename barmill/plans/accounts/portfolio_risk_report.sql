WITH priced AS (FROM stock_prices JOIN {{trading_days}} USING (tradedate) WHERE adjclose > 0),
returns AS (
    SELECT b.symbol, b.day_no, b.adjclose / a.adjclose - 1 AS r
    FROM priced a JOIN priced b ON a.symbol = b.symbol AND a.day_no + 1 = b.day_no),
held AS (SELECT *, count(*) OVER (PARTITION BY account_id) AS n_held FROM {{portfolio_valuation}}),
scenarios AS (
    SELECT account_id, day_no, sum(market_value * r) AS profit FROM held JOIN returns USING (symbol)
    GROUP BY ALL HAVING count(*) = min(n_held)),
figures AS (
    SELECT account_id, stddev_samp(profit) AS profit_std,
           list(profit ORDER BY profit)[:(count(*) + 19) // 20] AS worst,
           if(count(DISTINCT round(r, 12)) > 1, regr_slope(profit, r), NULL) AS index_exposure
    FROM scenarios LEFT JOIN (FROM returns WHERE symbol = '000001.SH') USING (day_no)
    GROUP BY account_id HAVING count(*) >= 20)
SELECT account_id, market_value,
       (SELECT count(*) FROM scenarios s WHERE s.account_id = a.account_id) AS n_days, profit_std,
       -worst[-1] AS value_at_risk, -list_avg(worst) AS expected_shortfall, index_exposure
FROM (SELECT account_id, sum(market_value) AS market_value FROM held GROUP BY ALL) a
LEFT JOIN figures USING (account_id)
