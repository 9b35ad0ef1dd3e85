"""I/O for raw feeds, partitioned tables, control documents and scratch storage."""
