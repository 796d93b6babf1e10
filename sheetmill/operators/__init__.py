"""DataFrame-to-DataFrame transformations. They do not read inputs or publish tables."""
