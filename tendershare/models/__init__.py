"""Machine learning models. Those that take a cutoff date train only on contracts published before it."""
