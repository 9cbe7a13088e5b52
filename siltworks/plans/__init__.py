"""Pipelines that chain operators into runs, and reports over their tables."""
