"""Reports computed from the dimension and fact tables."""
