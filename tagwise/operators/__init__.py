"""operators of tagwise."""
