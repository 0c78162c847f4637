"""Whole jobs: the warehouse refresh, report runs, the month cursor and the backfill."""
