"""Table operators: trades, candles, ordering and matrix algebra."""
