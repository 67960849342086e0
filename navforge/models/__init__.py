"""Staging, star schema and NAV mart models, implemented as DataFrame transformations."""
