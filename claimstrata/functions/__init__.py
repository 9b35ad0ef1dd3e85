"""Column expressions shared by all layers: money, dates, text and hashing."""
