"""Health, root-cause and trend analytics for fleets of fibre and copper gateways, on Spark."""

__version__ = "0.1.0"
