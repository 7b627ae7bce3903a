"""Clickstream, advertising and sales analytics for e-commerce, built on Spark."""
