"""Data sources: the raw feed, topics and the tables in a data folder."""
