-- uses: covered_months, closed_months
WITH steps AS (
    SELECT month_no, opening, closing
    FROM (SELECT customer_id, month_no + 1 AS month_no, premium AS opening FROM covered_months)
    FULL JOIN (SELECT customer_id, month_no, premium AS closing FROM covered_months)
        USING (customer_id, month_no)
)
SELECT
    snapshot_month,
    coalesce(sum(opening), 0)::DOUBLE AS opening_premium,
    coalesce(sum(closing) FILTER (opening IS NULL), 0)::DOUBLE AS gained,
    coalesce(sum(closing - opening) FILTER (closing > opening), 0)::DOUBLE AS increased,
    coalesce(sum(opening - closing) FILTER (closing < opening), 0)::DOUBLE AS decreased,
    coalesce(sum(opening) FILTER (closing IS NULL), 0)::DOUBLE AS lost,
    coalesce(sum(closing), 0)::DOUBLE AS closing_premium
FROM closed_months
LEFT JOIN steps USING (month_no)
WHERE month_no > 1
GROUP BY snapshot_month
