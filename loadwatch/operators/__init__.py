"""Reusable DataFrame operators: profiles, binned counts, drift and quality
metrics, reports, the demand forest and captured-traffic operators."""
