"""Whole jobs and reports over a warehouse handle."""
