"""Scalar expression builders that return Spark SQL strings, so they compose with expressions from the config."""
