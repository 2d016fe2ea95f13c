"""Reports on sales, customers and loyalty, exact or estimated with sketches."""
