-- uses: fact_in_soles
SELECT
    product_code, product_name, sum(premium)::DOUBLE AS premium,
    sum(commission)::DOUBLE AS commission,
    sum(premium)::DOUBLE / nullif(sum(sum(premium)) OVER (), 0)::DOUBLE AS premium_share,
    (rank() OVER (ORDER BY sum(premium) DESC))::INT AS premium_rank
FROM fact_in_soles
LEFT JOIN product_master USING (product_code)
GROUP BY product_code, product_name
