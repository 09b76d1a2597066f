-- Every trimmed date text in history that is a real day as d/M/yyyy, with that day.
SELECT text, try_strptime(text, '%d/%m/%Y')::DATE AS day
FROM (
    SELECT trim(signup_date, ' ') AS text FROM customer_history
    UNION
    SELECT trim(unnest([start_date, expiry_date]), ' ') FROM policy_history
)
WHERE regexp_full_match(text, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}') AND year(day) >= 1
