"""Typed warehouse tables and reports from wide, messy rental-listing feeds, on Spark."""
