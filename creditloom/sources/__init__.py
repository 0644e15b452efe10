"""I/O for tables, CSV files, model bundles and the shared working folder."""
