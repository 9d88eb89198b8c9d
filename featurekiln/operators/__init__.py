"""Lazy DataFrame operators of the feature store."""
