"""Generic DataFrame operators, independent of the claims domain: joins, merges, ordering and graph algorithms."""
