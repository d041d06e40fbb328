"""Audience analytics: activity, goals, retention, sessions and households.

Anonymous plays have no viewer and are excluded throughout. Per-viewer windows run on distinct
days or weeks rather than individual plays, so a shared account cannot overload a task.
"""
