"""tickgrid: price candles from market trades and sparse matrix products on Spark.

Every operator is a DataFrame-to-DataFrame transformation; the work is planned
by Catalyst and runs on the executors. Sub-packages:

- ``functions``: column expressions (timestamps, number formats, patterns).
- ``operators``: table operators (trade filters, OHLC candles, matrix algebra).
- ``sources``: readers and writers for trade CSV text, matrix text and stores.
- ``plans``: whole jobs composed from the operators, reading a folder of tables.
- ``streaming``: Structured Streaming versions of the candle, dedupe and
  product jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
