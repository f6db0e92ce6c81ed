"""Writers for text reports, CSV exchange files and incrementally updated tables."""
