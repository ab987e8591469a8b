"""Column expressions for a message's string fields: numbers, timestamps, coordinates, topics and JSON."""
