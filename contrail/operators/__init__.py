"""DataFrame-to-DataFrame transformations, grouped by subject."""
