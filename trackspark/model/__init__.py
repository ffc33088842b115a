"""Builders that turn decoded frames and match documents into dimension and fact tables."""
