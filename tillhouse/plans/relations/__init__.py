"""Jobs based on row relationships: cascading deletes, nested documents, the category tree and deduplication."""
