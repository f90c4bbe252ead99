"""Readers and writers for the panel's inputs and outputs."""
