-- uses: person_metrics
SELECT
    (sum(recency) // count(recency))::BIGINT AS recency,
    (sum(frequency) // count(*))::BIGINT AS frequency,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100
        AS monetary
FROM person_metrics
