WITH months AS (
    SELECT
        customer_id, snapshot_month, agency_code, segment_code, geo_code, status_code,
        [agency_code, segment_code, geo_code, status_code] AS attributes
    FROM customer_history
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_month
        ORDER BY agency_code NULLS FIRST, segment_code NULLS FIRST, geo_code NULLS FIRST,
            status_code NULLS FIRST
    ) = 1
),
changes AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER in_time AS is_change
    FROM months
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY snapshot_month)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER in_time)::INT AS version_no
    FROM changes
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY snapshot_month)
)
SELECT
    customer_id, version_no, agency_code, segment_code, geo_code, status_code,
    min(snapshot_month) AS valid_from,
    lead(min(snapshot_month)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
    count(*) AS months_seen
FROM numbered
GROUP BY customer_id, version_no, agency_code, segment_code, geo_code, status_code
