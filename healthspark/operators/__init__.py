"""DataFrame -> DataFrame operators: staging, counters, outputs, checks, merges."""
