"""Document indexing and search for the song catalogue."""
