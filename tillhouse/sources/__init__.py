"""Data sources and sinks: API responses, table directories and the warehouse."""
