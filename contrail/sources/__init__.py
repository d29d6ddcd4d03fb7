"""Readers and writers for the flight layers."""
