"""The bronze, silver and gold layers, and the fact tables used by downstream analyses."""
