SELECT row_id, issue_date, CAST(strftime(issue_date, '%Y%m%d') AS BIGINT) AS date_id
FROM {{parsed_dates}}
