"""Content analytics for videos, rhythms and the catalog."""
