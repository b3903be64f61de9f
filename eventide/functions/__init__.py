"""User-defined functions: SQL scalar and table functions registered by name, and mergeable user
aggregates."""
