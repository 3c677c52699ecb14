"""Composed jobs: each takes a session and a data root and returns a DataFrame."""
