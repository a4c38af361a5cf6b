"""Rosterflow: a Spark pipeline that streams user records from an API via a topic to a keyed table."""

__version__ = "0.1.0"
