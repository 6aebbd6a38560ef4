"""DataFrame operators: lateness replay, windows, rankings, ordered per-key scans,
joins, event patterns and timer-driven state machines."""
