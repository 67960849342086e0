"""Data sources and sinks: extracts, landed CSV files, stored tables and CSV reports."""
