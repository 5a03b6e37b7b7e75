"""The order database: customers, orders, deliveries and cylinders, loaded from submitted forms."""
