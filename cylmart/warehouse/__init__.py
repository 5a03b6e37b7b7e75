"""The star-schema warehouse: eight dimensions and three fact tables, loaded from the order database."""
