"""Products and categories: rankings, order lists and recommendations."""
