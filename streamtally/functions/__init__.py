"""Column expressions built from Spark functions: text decoding and splitting, access-log fields."""
