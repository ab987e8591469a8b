"""Streaming and batch analytics for event RSVP feeds, built on PySpark."""
