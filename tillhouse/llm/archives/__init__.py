"""Web archives: reading legacy ARC files, converting them, and reading and writing WARC."""
