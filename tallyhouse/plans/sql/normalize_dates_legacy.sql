SELECT row_id, issue_date, legacy_date, issue_date IS DISTINCT FROM legacy_date AS differs
FROM {{parsed_dates}}
