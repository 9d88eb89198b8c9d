"""Readers of the feature store's tables and of the event topic."""
