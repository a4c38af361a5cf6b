"""Models for account matching, country suggestion and feed anomaly detection."""
