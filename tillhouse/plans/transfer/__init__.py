"""Transfer data to and from relational databases and message topics."""
