-- Soles per unit of each currency that has a rate.
SELECT * FROM (VALUES ('PEN', 1.00), ('USD', 3.79)) rates (currency, rate)
