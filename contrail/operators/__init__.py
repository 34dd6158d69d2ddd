"""Reusable DataFrame operators: quality rules, dedup, merges, geofences, joins."""
