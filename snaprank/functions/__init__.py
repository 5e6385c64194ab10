"""Column-level helpers: payload parsing, time zones and geometry."""
