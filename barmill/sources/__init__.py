"""Data I/O: table schemas, the three bar sources, and the warehouse that jobs update."""
