WITH split AS (
    SELECT line_seq, string_split(header_line, ',') AS header,
           list_transform(regexp_extract_all(data_line || ',', '((?:"[^"]*"|[^",])*),', 1),
                          lambda f: replace(if(f LIKE '"%"', f[2:-2], f), '""', '"')) AS fields
    FROM csv_lines),
named AS (
    SELECT *, map(header, list_resize(fields, len(header))) AS m FROM split),
spellings AS (
    SELECT *, m['symbol'] AS spelling,
           CASE WHEN regexp_full_match(m['tradedate'], '\d{4}-\d\d-\d\d')
                THEN try_cast(m['tradedate'] AS DATE) END AS day,
           list_transform(
               [m['high'], m['low'], m['open'], m['close'],
                if('adjclose' IN header, m['adjclose'], m['close']),
                if('volume' IN header, m['volume'], '0'), if('amount' IN header, m['amount'], '0')],
               lambda x: {{parsed_number}}) AS v
    FROM named),
judged AS (
    SELECT *,
           CASE WHEN NOT list_has_all(header, ['tradedate', 'symbol', 'high', 'low', 'open', 'close'])
                    THEN 'missing_column'
                WHEN len(fields) > len(header) THEN 'extra_fields'
                WHEN symbol IS NULL OR day IS NULL THEN 'bad_key'
                WHEN list_count(v[1:5]) < 5 THEN 'bad_price' ELSE 'ok' END AS verdict,
           if(verdict = 'ok', list_transform(v, lambda x: round_even(x * 100, 0) / 100), NULL) AS r
    FROM spellings LEFT JOIN {{parsed_spellings}} USING (spelling))
SELECT line_seq, verdict, if(verdict = 'ok', symbol, NULL) AS symbol,
       if(verdict = 'ok', day, NULL) AS tradedate, r[1] AS high, r[2] AS low, r[3] AS open,
       r[4] AS close, r[5] AS adjclose, if(verdict = 'ok', round_even(v[6], 0), NULL) AS volume,
       r[7] AS amount
FROM judged
