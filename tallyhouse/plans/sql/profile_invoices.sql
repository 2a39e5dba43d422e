WITH cells AS (SELECT column_name AS key, value, true AS counts FROM {{raw_cells}})
SELECT key AS column_name, row_count, 10 AS column_count, null_count, distinct_count, inferred_type
FROM {{cell_profile}}
