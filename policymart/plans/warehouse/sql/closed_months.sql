-- The twelve months of 2010, with the day after each.
SELECT
    strftime(first_day, '%Y%m') AS snapshot_month, month(first_day) AS month_no,
    (first_day + INTERVAL 1 MONTH)::DATE AS day_after
FROM range(DATE '2010-01-01', DATE '2011-01-01', INTERVAL 1 MONTH) months (first_day)
