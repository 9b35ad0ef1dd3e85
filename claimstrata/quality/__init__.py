"""Declarative data-quality rules, per-layer rule suites and the quality gate that enforces them."""
