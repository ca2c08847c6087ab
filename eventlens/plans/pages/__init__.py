"""Page analytics: the most requested pages in the web server access log."""
