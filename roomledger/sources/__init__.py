"""Reading feed tables, landing and scanning CSV exports, publishing catalog tables."""
