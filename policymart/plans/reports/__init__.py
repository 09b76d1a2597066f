"""Dashboard reporting tables: sales, trends and customer lists."""
