"""Word counts over a stream of text lines."""
