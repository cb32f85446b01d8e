SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY status <> 0, signal_date DESC, symbol))::INT
              AS keep_rank
FROM pending_orders
QUALIFY keep_rank <= 10000
