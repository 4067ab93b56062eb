"""I/O for input tables, CSV files, stored results and the shared working directory."""
