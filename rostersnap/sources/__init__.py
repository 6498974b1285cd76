"""Where data comes from and goes to: landing folders, CSV snapshots, lookups, tables."""
