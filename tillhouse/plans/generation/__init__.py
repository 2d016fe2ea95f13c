"""Consistent synthetic shop data at any scale, for load tests."""
