"""Reusable relational operators: deduplication, Type 2 history, as-of joins,
merges, distributed global ranks and data-quality checks."""
