"""Hot items: rankings of the most viewed items."""
