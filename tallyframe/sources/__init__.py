"""Readers that turn raw files into DataFrames, and text sinks."""
