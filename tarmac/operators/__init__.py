"""Schema-agnostic warehouse operators: dimensions, lookups, aggregates, windows, SCD, graphs."""
