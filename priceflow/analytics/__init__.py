"""Analytics on stored prices by series, sector, market and source."""
