"""DataFrame-in, DataFrame-out operators. None of them touches storage."""
