"""Users: profiles, segments and linked accounts."""
