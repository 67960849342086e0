"""Reports built on the marts: NAV time series, reconciliation, exposure and performance."""
