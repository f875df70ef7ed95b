"""Repricing for the two marketplaces: price sheets, API requests and replies."""
