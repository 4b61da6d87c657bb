"""Seller analytics. Sellers are identified only by name within a distributor ID."""
