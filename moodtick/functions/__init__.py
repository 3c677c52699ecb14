"""Column expressions shared by every operator; each returns a ``Column``."""
