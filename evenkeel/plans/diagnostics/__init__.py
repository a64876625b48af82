"""Table diagnostics to run before a large join or sort."""
