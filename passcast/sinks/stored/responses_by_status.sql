-- Provider calls of one run date per HTTP status.
-- Bound values: :table (a table or view name), :run_date (DATE).
SELECT run_date,
       status,
       count(*) AS rows_logged,
       count(DISTINCT response_id) AS calls
FROM IDENTIFIER(:table)
WHERE run_date = :run_date
GROUP BY run_date, status
