"""Machine learning models for recommendations, churn, clicks, completion, segments and forecasts.

Models are saved as small tables alongside their results and loaded from there for scoring.
"""
