"""Models trained on sales data. Predictive models hold out the most recent data for evaluation."""
