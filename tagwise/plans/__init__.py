"""plans of tagwise."""
