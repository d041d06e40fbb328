"""Offline recommender evaluation from logs, and recommendations mined from viewing history."""
