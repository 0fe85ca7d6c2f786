"""Reports on the keys, fragments and sources in the fragment table."""
