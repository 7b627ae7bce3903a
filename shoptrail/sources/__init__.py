"""Source table readers, row validation and result storage."""
