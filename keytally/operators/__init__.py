"""DataFrame transformations for stored records."""
