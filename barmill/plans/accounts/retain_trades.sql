SELECT *, CASE WHEN trade_date IS NOT NULL
               THEN dense_rank() OVER (PARTITION BY account_id ORDER BY trade_date DESC NULLS LAST)
          END::INT AS date_rank
FROM trade_history
QUALIFY date_rank IS NULL OR date_rank <= 500
