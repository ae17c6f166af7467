"""DataFrame transformations: the analyses and their shared building blocks."""
