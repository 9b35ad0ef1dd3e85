"""Logical plans for each layer: DataFrame transformations that do not persist their output."""
