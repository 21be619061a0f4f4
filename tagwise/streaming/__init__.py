"""streaming of tagwise."""
