"""Write pages to WARC archives (ISO 28500), and read archives of any size in parallel byte ranges."""
