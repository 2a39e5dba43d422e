SELECT r.batch_no, count(*) AS rows_in, count(kept.row_id) AS rows_kept,
       coalesce(sum(kept.total), 0) AS kept_total,
       count(*) FILTER (r.issue_date IS NULL) AS bad_dates,
       count(*) FILTER (r.unit_price IS NULL) AS bad_prices,
       count(*) FILTER (r.was_imputed) AS imputed_totals,
       count(*) FILTER (r.id_derived) AS derived_ids,
       count(*) FILTER (r.item_description IS NULL) AS missing_items,
       count(*) FILTER (r.status_defaulted) AS defaulted_statuses
FROM {{cleaned_rows}} r LEFT JOIN {{kept_rows}} kept ON kept.row_id = r.row_id
GROUP BY r.batch_no
