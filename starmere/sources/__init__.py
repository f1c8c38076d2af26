"""Readers for source CSV and JSON files, directory listings and Parquet snapshots."""
