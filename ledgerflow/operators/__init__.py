"""General-purpose DataFrame transformations that handle skewed keys."""
