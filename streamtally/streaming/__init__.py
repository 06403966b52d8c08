"""Streaming jobs and ready-to-start applications built from the operators, sources and sinks."""
