-- uses: screened_feed_rows, most_frequent_districts
SELECT * REPLACE (
    rtrim(customer_id, ' ') AS customer_id,
    ('0000' || ltrim(agency_code, ' '))[-4:] AS agency_code,
    rtrim(segment_code, ' ') AS segment_code,
    upper(rtrim(sex, ' ')) AS sex,
    CASE length(rtrim(geo_code, ' '))
        WHEN 0 THEN (SELECT top.geo_code FROM most_frequent_districts top WHERE count_rank = 1)
        ELSE if(length(rtrim(geo_code, ' ')) < 7, '0', '') || rtrim(geo_code, ' ')
    END AS geo_code,
    coalesce(try_cast(trim(income, ' ') AS DECIMAL(18, 2)), 0) AS income,
    left(upper(rtrim(status_code, ' ')), 1) AS status_code
)
FROM customer_feed
SEMI JOIN (FROM screened_feed_rows WHERE feed = 'customer' AND reason IS NULL)
    USING (file_name, line_no)
