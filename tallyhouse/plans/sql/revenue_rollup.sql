WITH sales AS (
    SELECT customer_id, amount, coalesce(state, 'pending') AS state,
           unnest(['month', 'quarter', 'year', 'all']) AS period_kind,
           unnest([strftime(full_date, '%Y-%m'), year(full_date) || '-Q' || quarter(full_date),
                   strftime(full_date, '%Y'), 'all']) AS period
    FROM {{dated_sales}}
    LEFT JOIN {{status_words}}
    ON word = lower(regexp_replace(status, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'))
)
SELECT period, period_kind, count(*) AS sales, count(DISTINCT customer_id) AS customers,
       sum(amount) AS revenue,
       sum(if(state = 'paid', amount, 0)) AS paid, sum(if(state = 'pending', amount, 0)) AS pending,
       sum(if(state = 'refunded', amount, 0)) AS refunded,
       sum(if(state = 'cancelled', amount, 0)) AS cancelled
FROM sales
GROUP BY period, period_kind
