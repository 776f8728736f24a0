"""Join, row numbering and materialisation strategies for large or skewed data."""
