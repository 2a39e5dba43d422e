-- The profile of each key in `cells(key, value, counts)`, which the surrounding query defines.
SELECT key,
       count(*) FILTER (counts) AS row_count,
       count(*) FILTER (counts AND value IS NULL) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(value, ' *[-+]?[0-9]+ *'))
                 AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                 value, ' *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *')) THEN 'double'
            WHEN bool_and(regexp_full_match(lower(value), ' *(true|false) *')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY key
