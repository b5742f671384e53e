"""Models trained on stored prices and bars, persisted in the warehouse and loaded for scoring."""
