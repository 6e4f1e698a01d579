"""Heat-index analytics for weather-station networks, on Spark tables and streams."""

__version__ = "0.1.0"
