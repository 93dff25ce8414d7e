"""DataFrame -> DataFrame transforms for each layer of the store."""
