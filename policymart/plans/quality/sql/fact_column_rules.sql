-- Each column of the fact, whether it needs a value, and its greatest width if it is text.
SELECT column_name, column_name <> 'expiry_date' AS is_required, max_width
FROM (
    SELECT unnest(names) AS column_name, max_width
    FROM (
        VALUES
            (257, ['customer_id']),
            (255, ['agency_code', 'segment_code', 'geo_code', 'signup_date', 'product_code']),
            (255, ['currency', 'start_date', 'expiry_date']),
            (6, ['snapshot_month']),
            (2, ['channel_code']),
            (1, ['sex', 'status_code']),
            (1, ['flag_vip', 'flag_vph', 'flag_tc', 'flag_aho', 'flag_seg', 'flag_sbs']),
            (NULL, ['age', 'income', 'age_band_id', 'income_band_id']),
            (NULL, ['total_premium', 'total_sum_insured', 'total_commission'])
    ) widths (max_width, names)
)
