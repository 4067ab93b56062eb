"""Profile, model and predict taxi and for-hire trips with Spark."""

__version__ = "0.1.0"
