"""Column expressions: quote-aware CSV splitting, number and date checks, units, great-circle geometry."""
