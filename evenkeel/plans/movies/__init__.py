"""Process a movie export in JSON Lines format."""
