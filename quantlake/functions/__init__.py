"""Column expressions shared by the jobs: time buckets, parsing, cleansing."""
