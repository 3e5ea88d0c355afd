"""Operators over the rating log, the title catalog and the rating feed."""
