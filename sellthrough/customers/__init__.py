"""Customer analytics. A customer counts as active on any day with a sales row, including a refund."""
