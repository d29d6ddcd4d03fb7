"""Incremental ingestion of landed rows and latest-version merging."""
