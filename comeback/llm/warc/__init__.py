"""Write web archive (WARC) files and read them in parallel."""
