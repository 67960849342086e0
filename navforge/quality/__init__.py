"""Data quality: declarative checks, audits that explain failures, and delivery monitoring."""
