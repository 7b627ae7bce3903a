"""Loading, repairing, reshaping and exporting stored tables."""
