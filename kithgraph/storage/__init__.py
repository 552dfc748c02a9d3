"""Storage for scratch tables, final job outputs and incrementally updated tables."""
