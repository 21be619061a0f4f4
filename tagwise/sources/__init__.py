"""sources of tagwise."""
