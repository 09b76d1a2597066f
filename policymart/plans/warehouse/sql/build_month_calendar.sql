WITH calendar AS (
    SELECT
        strftime(first_day, '%Y%m') AS snapshot_month,
        year(first_day)::INT AS year_no,
        month(first_day)::INT AS month_no,
        strftime(first_day, '%m-') || [
            'ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'
        ][month_no] AS label
    FROM range(DATE '2010-01-01', DATE '2012-01-01', INTERVAL 1 MONTH) months (first_day)
)
SELECT
    *,
    (SELECT count(*) FROM customer_history h WHERE h.snapshot_month = calendar.snapshot_month)
        AS customer_rows,
    (SELECT count(*) FROM policy_history h WHERE h.snapshot_month = calendar.snapshot_month)
        AS policy_rows,
    (SELECT count(*) FROM flag_history h WHERE h.snapshot_month = calendar.snapshot_month)
        AS flag_rows
FROM calendar
