-- uses: reloaded_policies
SELECT * REPLACE (
    premium::DOUBLE AS premium, sum_insured::DOUBLE AS sum_insured, commission::DOUBLE AS commission
)
FROM reloaded_policies
