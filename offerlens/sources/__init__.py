"""Reading and writing: Parquet tables, '+'-separated text feeds, stored tables."""
