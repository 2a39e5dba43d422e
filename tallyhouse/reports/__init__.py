"""Metrics, views and reports over the star schema and over cleaned exports."""
