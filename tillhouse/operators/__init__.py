"""Generic DataFrame operators, independent of the shop's data model.

They are designed for skewed data and distribute each hot key across many tasks.
"""
