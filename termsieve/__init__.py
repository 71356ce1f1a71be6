"""Term analytics and text classification for labelled reviews, on Apache Spark."""

__version__ = "0.1.0"
