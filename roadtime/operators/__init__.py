"""Reusable DataFrame operators of the road-traffic domain."""
