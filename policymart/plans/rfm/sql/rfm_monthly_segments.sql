-- uses: person_rows, closed_months, segment_by_score
WITH metrics AS (
    SELECT
        months.snapshot_month AS as_of_month, customer_id,
        (day_after - max(signed_up_on))::INT AS recency,
        count(*) AS frequency,
        sign(sum(premium_units)) * (
            (abs(sum(premium_units)) + 50 * count(premium_units)) // (100 * count(premium_units))
        ) AS cents
    FROM person_rows
    JOIN closed_months months ON person_rows.snapshot_month <= months.snapshot_month
    GROUP BY months.snapshot_month, day_after, customer_id
),
scores AS (
    SELECT
        * EXCLUDE (cents), cents / 100 AS monetary,
        (
            ntile(5) OVER (PARTITION BY as_of_month ORDER BY recency DESC NULLS FIRST, customer_id)
            + 2 * ntile(5) OVER (PARTITION BY as_of_month ORDER BY frequency, customer_id)
            + 3 * ntile(5) OVER (PARTITION BY as_of_month ORDER BY cents NULLS FIRST, customer_id)
        )::INT AS score
    FROM metrics
)
SELECT * FROM scores JOIN segment_by_score USING (score)
