"""Exploratory analysis of plays: column profiles, KPIs, viewing habits and completion."""
