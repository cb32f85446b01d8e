SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY nav_date DESC))::INT AS keep_rank
FROM account_history
QUALIFY keep_rank <= 2000
