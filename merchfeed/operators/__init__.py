"""DataFrame transformations that make up the export pipelines."""
