"""Recommender dashboard: pre- and post-launch metrics and the job that publishes them."""
