"""DataFrame transformations. None of them writes to a caller's output location."""
