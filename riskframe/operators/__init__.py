"""DataFrame operators: cleaning, profiling, correlation, deduplication and
statement-feed maintenance."""
