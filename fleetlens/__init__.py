"""Load, validate, analyse and maintain an electric-vehicle registry on Apache Spark."""

__version__ = "0.1.0"
