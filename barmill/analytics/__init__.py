"""Per-ticker indicators and market-wide statistics."""
