"""DataFrame transformations for the catalogue."""
