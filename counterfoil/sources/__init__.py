"""Table definitions and the storage layer that reads and writes them."""
