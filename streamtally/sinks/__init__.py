"""Writers: replay-safe per-batch outputs, the counter store, console previews, topics and JDBC."""
