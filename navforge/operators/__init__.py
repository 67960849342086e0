"""Generic DataFrame operators that take column names, contain no fund-specific logic, and tolerate data skew."""
