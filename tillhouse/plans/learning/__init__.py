"""Machine learning models for the shop tables. Each trains on rows before a cutoff and scores those after it."""
