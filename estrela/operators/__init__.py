"""Schema-independent warehouse operators: deduplication, keys, lookups, checks, star queries."""
