"""Readers for input tables and CSV exports, and writers for results."""
