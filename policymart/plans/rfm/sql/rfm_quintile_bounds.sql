-- uses: scored_persons
SELECT
    metric, quintile, count(*) AS customers, count(*) - count(value) AS null_values,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT
        unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([r_score, f_score, m_score]) AS quintile,
        unnest([recency, frequency, monetary]) AS value
    FROM scored_persons
)
GROUP BY metric, quintile
