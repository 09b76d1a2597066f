-- Every row of the three feeds with the first reason to reject it, or null.
SELECT
    feed, file_name, line_no, arrived_at, customer_id, snapshot_month,
    CASE
        WHEN list_bool_or([field IS NULL OR contains(field, ';') FOR field IN fields])
            THEN 'field_count'
        WHEN list_max([length(field) FOR field IN fields]) > 50 THEN 'too_long'
        WHEN trim(customer_id, ' ') = '' THEN 'blank_customer'
        WHEN NOT regexp_full_match(snapshot_month, '[0-9]{4}(0[1-9]|1[012])') THEN 'bad_month'
        WHEN list_bool_or([
            NOT regexp_full_match(amount, ' *([+-]?[0-9]{1,12}([.][0-9]+)?)? *')
            FOR amount IN amounts
        ]) THEN 'bad_amount'
    END AS reason
FROM (
    SELECT
        'customer' AS feed, file_name, line_no, arrived_at, customer_id, snapshot_month,
        [customer_id, agency_code, segment_code, snapshot_month, sex, age, geo_code, income,
            status_code, signup_date] AS fields,
        [income] AS amounts
    FROM customer_feed
    UNION ALL
    SELECT
        'policy', file_name, line_no, arrived_at, customer_id, snapshot_month,
        [customer_id, snapshot_month, product_code, channel_code, currency, start_date,
            expiry_date, premium, sum_insured, commission],
        [premium, sum_insured, commission]
    FROM policy_feed
    UNION ALL
    SELECT
        'flag', file_name, line_no, arrived_at, customer_id, snapshot_month,
        [customer_id, snapshot_month, flag_vip, flag_vph, flag_tc, flag_aho, flag_seg, flag_sbs],
        []
    FROM flag_feed
)
