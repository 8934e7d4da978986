"""Feed specifications and readers for delivered files and landed tables."""
