"""DataFrame operators: quality rules, deduplication, keys, aggregates, marks."""
