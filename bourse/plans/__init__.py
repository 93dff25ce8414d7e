"""Jobs that chain operators and write layers, and join helpers."""
