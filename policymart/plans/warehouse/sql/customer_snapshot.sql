-- uses: banded_customers
SELECT * REPLACE (income::DOUBLE AS income) FROM banded_customers
