"""Free text and packed name=value records."""
