"""Input table schemas and storage I/O."""
