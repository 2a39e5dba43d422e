-- The last complete renumbering asked for each customer.
SELECT customer_id, arg_max(new_customer_id, edit_id) AS new_id
FROM customer_edits
WHERE edit_kind = 'rekey' AND customer_id IS NOT NULL AND new_customer_id IS NOT NULL
GROUP BY customer_id
