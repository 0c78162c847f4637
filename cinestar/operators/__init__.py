"""DataFrame operators of the warehouse: cleaning, checks, star model, reports and profiles."""
