"""DataFrame transformations. Generic operators live in this package, and domain-specific ones in its subpackages."""
