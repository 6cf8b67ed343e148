"""Analytics on the stored tables and snapshots, implemented as DataFrame transformations."""
