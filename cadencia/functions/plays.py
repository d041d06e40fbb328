"""Per-play metrics, derived from the standard column names with NaN treated as null."""

from pyspark.sql import Column

from cadencia.functions.missing import is_finite, is_known, nan_to_null


def watched_fraction() -> Column:
    """Return the fraction watched. The source column is already a fraction despite its name."""
    return nan_to_null("video_watched_percentage")


def watched_minutes() -> Column:
    """Return video length times fraction watched, unclamped, or null if either is missing."""
    return nan_to_null("video_length_min") * watched_fraction()


def rating() -> Column:
    return nan_to_null("video_rating")


def weekly_goal() -> Column:
    return nan_to_null("user_class_per_week_goal")


def is_known_viewer() -> Column:
    """Return a predicate that excludes anonymous rows."""
    return is_known("user_id")


def is_plottable() -> Column:
    """Return a predicate for plays whose video length and fraction watched are both finite."""
    return is_finite("video_length_min") & is_finite("video_watched_percentage")
