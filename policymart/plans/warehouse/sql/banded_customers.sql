-- Customer history with an integer age and both bands: each bound that is passed adds one.
SELECT
    *,
    if(age >= 1, 2 + len([b FOR b IN [25, 30, 35, 40, 45, 50, 55, 60, 65] IF age > b]), 1)::INT
        AS age_band_id,
    if(income <> 0, 2 + len([b FOR b IN [1000, 2500, 3500, 7000, 10000] IF income > b]), 1)::INT
        AS income_band_id
FROM (
    SELECT * REPLACE (
        CASE
            WHEN trim(age, ' ') = '' THEN 0
            WHEN regexp_full_match(age, ' *[+-]?[0-9]{1,9} *') THEN try_cast(trim(age, ' ') AS INT)
        END AS age,
        trim(signup_date, ' ') AS signup_date
    )
    FROM customer_history
)
