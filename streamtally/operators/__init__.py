"""DataFrame to DataFrame steps: parsing, cleaning, dedup, counts, counters, keying and word counts."""
