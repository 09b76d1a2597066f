-- uses: summed_policies
SELECT * EXCLUDE (total_premium, total_sum_insured, total_commission), COLUMNS('^total_')::DOUBLE
FROM summed_policies
