-- Part: what each non-blank spelling in the table called spellings stands for.
SELECT spelling, if(market = '', code, code || '.' || market) AS symbol, market, code,
       CASE WHEN market = 'SH' AND code ^@ '688' THEN 'star' WHEN market = 'SH' THEN 'sh_main'
            WHEN market = 'SZ' AND code ^@ '300' THEN 'growth'
            WHEN market = 'SZ' AND code ^@ '002' THEN 'sme' WHEN market = 'SZ' THEN 'sz_main'
            WHEN market = 'BJ' OR code ^@ '920' THEN 'bj' ELSE 'other' END AS board
FROM (
    SELECT spelling, upper(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS t,
           CASE WHEN regexp_matches(t, '^(SH|SZ|BJ)\.') THEN [t[1:2], t[4:]]
                WHEN regexp_matches(t, '^[^.]*\.(SH|SZ|BJ)$') THEN [t[-2:], split_part(t, '.', 1)]
                WHEN regexp_matches(t, '^(SH|SZ|BJ)') THEN [t[1:2], t[3:]]
                WHEN regexp_matches(t, '^[A-Z]{2}[0-9]{6,}$') THEN ['', t[1:2] || '.' || t[3:]]
                ELSE ['', t] END AS parts,
           parts[1] AS market, parts[2] AS code
    FROM (SELECT DISTINCT spelling FROM spellings))
WHERE t <> ''
