"""Column expressions: year parsing, decades, author-list helpers, name keys."""
