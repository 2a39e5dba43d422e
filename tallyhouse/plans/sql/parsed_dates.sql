-- Each raw row's issue date under both date policies.
WITH tokens AS (
    SELECT row_id,
           regexp_replace(issue_date, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS stripped,
           regexp_replace(split_part(stripped, ' ', 1), '(?s)T[0-9].*', '') AS token
    FROM raw_invoices
), parts AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(token, '[0-9]{8}') THEN [token[1:4], token[5:6], token[7:8]]
                WHEN regexp_full_match(token, '[0-9]{6}') THEN [token[1:2], token[3:4], token[5:6]]
                ELSE regexp_split_to_array(lower(token), '[-/.]') END AS p,
           ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
            'september', 'october', 'november', 'december'] AS months,
           months || list_transform(months, lambda name: name[1:3]) AS names
    FROM tokens
), numbers AS (
    SELECT row_id, p,
           list_transform(p, lambda x: if(regexp_full_match(x, '[0-9]{1,2}|[1-9][0-9]{3}'),
                                          TRY_CAST(x AS INT), NULL)) AS n,
           n[1] AS a, n[2] AS b, n[3] AS c,
           (list_position(names, p[1]) - 1) % 12 + 1 AS month_a,
           (list_position(names, p[2]) - 1) % 12 + 1 AS month_b
    FROM parts
), orders AS (
    SELECT row_id,
           a IS NOT NULL AND b IS NOT NULL AND (a > 31 OR b <= 12 AND c <= 31) AS year_first,
           CASE WHEN len(p) <> 3 THEN NULL
                WHEN month_a IS NOT NULL THEN [c, month_a, b]
                WHEN month_b IS NOT NULL THEN if(c > 31, [c, month_b, a], [a, month_b, c])
                WHEN year_first THEN [a, b, c]
                WHEN a > 12 OR b <= 12 THEN [c, b, a]
                ELSE [c, a, b] END AS iso,
           if(len(p) = 3 AND year_first AND c <= 12, [a, c, b], iso) AS legacy,
           iso[1] + CASE WHEN iso[1] < 76 THEN 2000 WHEN iso[1] < 100 THEN 1900 ELSE 0 END AS year
    FROM numbers
)
SELECT row_id,
       TRY_CAST(year || '-' || iso[2] || '-' || iso[3] AS DATE) AS issue_date,
       TRY_CAST(year || '-' || legacy[2] || '-' || legacy[3] AS DATE) AS legacy_date
FROM orders
