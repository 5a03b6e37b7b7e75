"""Spark data platform for a gas-cylinder distributor.

Web form submissions land as JSON files. Daily jobs merge them into an order database and a complaint
store, and load a star-schema warehouse from the order database. Monthly jobs publish extracts for
analysts and for the price model.
"""
