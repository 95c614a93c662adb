"""End-to-end queries, each composed from operators into a single lazy Spark plan."""
