"""Pipelines that read and write the feature store's tables."""
