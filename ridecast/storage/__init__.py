"""Storage layer: the shared workspace, output writers and incrementally updated tables."""
