"""Data marts: derived tables that are fully refreshed from the shop tables."""
