"""Analyses that each transform a DataFrame of events or requests into a DataFrame of results."""
