"""Data I/O: table definitions, text formats and output directories with atomic commits."""
