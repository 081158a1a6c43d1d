"""Readers that turn raw text and bytes tables into typed DataFrames."""
