"""Reports and models over cleaned claims, for finance, care management and payment review."""
