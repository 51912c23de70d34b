"""Building blocks that know nothing of devices: skew-safe windows, bounded broadcasts and intermediate tables."""
