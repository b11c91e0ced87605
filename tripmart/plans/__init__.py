"""Jobs over the given tables and the stored layers, each returning a DataFrame."""
