"""Dashboard panels and alerts computed from a table of scraped metric samples."""
