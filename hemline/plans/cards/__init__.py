"""Marketplace cards, the bundles they are shown in, and the SKU codes that map them to our products."""
