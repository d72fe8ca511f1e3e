"""Event-journey analytics and long-term unemployment risk modelling on Spark."""

__version__ = "0.1.0"
