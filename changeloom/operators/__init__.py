"""DataFrame operators: latest-by-key, lookup joins, diffs and sketches."""
