"""Load feeds into monthly history tables: validation, cleansing, reloads and corrections."""
