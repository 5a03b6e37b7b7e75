"""Reports on sales, deliveries and the cylinder fleet."""
