WITH typed AS (
    SELECT fetch_seq, code, CASE adjust_flag WHEN '2' THEN 'qfq' WHEN '1' THEN 'hfq' END AS series,
           if(regexp_full_match(bar_date, '\d{4}-\d\d-\d\d'), try_cast(bar_date AS DATE), NULL) AS day,
           list_transform([open, high, low, close, volume, amount], lambda x: {{parsed_number}}) AS v
    FROM fetched_bars
    WHERE code IN (SELECT code FROM security_master WHERE sec_type = '1' AND status = '1')),
valid AS (
    SELECT series, code, day AS bar_date, v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close,
           v[5] AS volume, v[6] AS amount
    FROM typed WHERE series IS NOT NULL AND day IS NOT NULL AND v[4] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, code, day ORDER BY fetch_seq) = 1),
first_run AS (
    SELECT *, DATE '2025-06-20' AS loaded_on FROM valid WHERE bar_date BETWEEN loaded_on - 90 AND loaded_on),
-- The Sunday run is skipped, and the repeated run can only meet stored keys.
second_run AS (
    SELECT *, DATE '2025-06-27' AS loaded_on FROM valid ANTI JOIN first_run USING (series, code, bar_date)
    WHERE bar_date <= DATE '2025-06-27' AND bar_date >= coalesce(
        (SELECT max(bar_date) + 1 FROM first_run WHERE series = 'qfq'), DATE '2025-06-27' - 90))
FROM first_run UNION ALL FROM second_run
