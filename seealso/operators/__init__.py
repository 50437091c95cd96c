"""DataFrame-to-DataFrame transformations that do not read job inputs or write job outputs."""
