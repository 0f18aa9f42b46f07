"""Column expressions for tokenization, UTC date arithmetic, geospatial filtering and vector algebra."""
