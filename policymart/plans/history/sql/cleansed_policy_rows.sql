-- uses: screened_feed_rows
SELECT * REPLACE (
    rtrim(customer_id, ' ') AS customer_id,
    ('0000' || ltrim(product_code, ' '))[-4:] AS product_code,
    ('00' || ltrim(channel_code, ' '))[-2:] AS channel_code,
    upper(rtrim(currency, ' ')) AS currency,
    coalesce(try_cast(trim(premium, ' ') AS DECIMAL(18, 2)), 0) AS premium,
    coalesce(try_cast(trim(sum_insured, ' ') AS DECIMAL(18, 2)), 0) AS sum_insured,
    coalesce(try_cast(trim(commission, ' ') AS DECIMAL(18, 2)), 0) AS commission
)
FROM policy_feed
SEMI JOIN (FROM screened_feed_rows WHERE feed = 'policy' AND reason IS NULL)
    USING (file_name, line_no)
