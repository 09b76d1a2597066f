-- uses: fact_in_soles, districts
SELECT
    ['district', 'province', 'department', 'country']
        [1 + grouping(department) + grouping(province) + grouping(district)] AS area_level,
    department, province, district, sum(premium)::DOUBLE AS premium,
    count(DISTINCT customer_id) AS customers
FROM fact_in_soles
JOIN (SELECT coalesce(COLUMNS(*), '') FROM districts) USING (geo_code)
GROUP BY ROLLUP (department, province, district)
HAVING count(*) > 0
