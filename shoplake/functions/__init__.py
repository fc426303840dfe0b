"""Column expressions shared by every model and query."""
