"""Complete jobs over the input tables."""
