"""DataFrame operators: range lookups, top-k, validation and sampling."""
