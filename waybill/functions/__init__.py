"""Column expressions: per-row delivery metrics and exact aggregate measures."""
