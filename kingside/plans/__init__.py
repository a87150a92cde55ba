"""End-to-end jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""
