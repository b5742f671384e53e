"""Market analytics over the stored prices, dividends and bars."""
