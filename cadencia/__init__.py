"""Engagement analytics and recommender monitoring for a video-class service, built on PySpark."""

__version__ = "0.1.0"
