"""Similar-item search and rating prediction on user-item tables, written for Spark."""

__version__ = "0.1.0"
