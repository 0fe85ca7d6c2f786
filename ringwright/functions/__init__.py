"""Row-level column functions for parsing, labelling, fragmentation and key generation. None triggers a shuffle."""
