"""I/O for tables, CSV files, reports, saved models and the shared working directory."""
