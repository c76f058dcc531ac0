"""Data sources and storage: input folders, feed responses and the data lake."""
