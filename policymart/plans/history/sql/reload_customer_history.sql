-- uses: reloaded_customers
SELECT * REPLACE (income::DOUBLE AS income) FROM reloaded_customers
