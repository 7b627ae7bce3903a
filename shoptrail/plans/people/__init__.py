"""Jobs that process person records in JSON Lines files."""
