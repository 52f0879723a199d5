"""Structured Streaming jobs over the delivered tables read as file streams."""
