"""Readers that parse raw files and change logs into typed, validated DataFrames."""
