"""A Spark data mart for on-demand service businesses: loading, validation and reporting."""

__version__ = "0.1.0"
