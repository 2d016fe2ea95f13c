"""Clean, validate and load intake rows into the shop tables."""
