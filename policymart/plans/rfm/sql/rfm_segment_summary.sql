-- uses: scored_persons
SELECT
    rfm_segment,
    count(*) AS customers,
    ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100
        AS customer_pct,
    (sum(recency) // count(recency))::BIGINT AS recency,
    (sum(frequency) // count(*))::BIGINT AS frequency,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100
        AS monetary
FROM scored_persons
GROUP BY rfm_segment
ORDER BY rfm_segment
