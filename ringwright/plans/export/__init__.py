"""Export jobs: compute structure keys and fragments and write the flattened result as tab-separated files."""
