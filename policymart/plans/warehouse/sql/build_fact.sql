-- uses: fact
SELECT * REPLACE (
    income::DOUBLE AS income, total_premium::DOUBLE AS total_premium,
    total_sum_insured::DOUBLE AS total_sum_insured, total_commission::DOUBLE AS total_commission
)
FROM fact
