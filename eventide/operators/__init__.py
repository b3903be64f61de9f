"""DataFrame operators: per-key ordered scans (``sequence``), rolling aggregates, windows, watermarks,
alerts and timers, monitors, event patterns and the general matcher, and explicit partitioning."""
