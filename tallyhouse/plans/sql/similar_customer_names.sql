-- Names one edit apart share a start and an end, with at most one character between the two.
WITH names AS (
    SELECT lower(regexp_replace(customer_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS name,
           count(*) AS customers
    FROM dim_customer
    GROUP BY 1
    HAVING name NOT IN ('unknown', '')
), cuts AS (
    SELECT name, customers, name[1:place] AS head, unnest([name[place + 1:], name[place + 2:]]) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name))) AS place FROM names)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.customers AS customers_a, b.customers AS customers_b
FROM cuts a JOIN cuts b USING (head, tail)
WHERE a.name < b.name
