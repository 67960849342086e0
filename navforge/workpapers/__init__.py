"""Audit workpapers: each query exposes one step between the extracts and the marts, to trace a value to its source."""
