"""Readers and writers: trade CSV text, matrix text, candle files and stores."""
