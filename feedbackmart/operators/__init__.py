"""DataFrame operators: keyed inserts, skew-resistant lookups, cleaning and star schema rows."""
