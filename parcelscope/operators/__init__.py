"""DataFrame operators of the delivery analytics, grouped by topic."""
