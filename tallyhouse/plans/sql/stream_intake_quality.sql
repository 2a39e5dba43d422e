SELECT CAST(sent_at AS DATE) AS sent_day, count(*) AS rows_in,
       count(*) FILTER (issue_date IS NULL) AS bad_dates,
       count(*) FILTER (was_imputed) AS imputed_totals,
       count(*) FILTER (id_derived) AS derived_ids,
       count(*) FILTER (status_defaulted) AS defaulted_statuses
FROM {{cleaned_rows}}
GROUP BY sent_day
