"""DataFrame transformations that do not write to the archive."""
