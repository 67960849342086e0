"""Net asset value (NAV) analytics for private funds and their portfolio companies, on PySpark."""

__version__ = "0.1.0"
