"""functions of tagwise."""
