"""DataFrame -> DataFrame operators over the market tables."""
