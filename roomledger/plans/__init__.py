"""Whole loads: the listings load, the CSV export load and the listing state upsert."""
