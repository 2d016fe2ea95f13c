"""Change data capture (CDC): logging changes, replicating them, and reconstructing history from them."""
