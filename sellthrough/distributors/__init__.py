"""Distributor analytics: activity, revenue and the register that maps distributor ids to names."""
