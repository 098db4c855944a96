"""Landing raw tables and loading downloaded files."""
