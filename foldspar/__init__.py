"""Feature engineering and model ensembling on Apache Spark."""

__version__ = "0.1.0"

# Default random seed for all shuffles, splits, searches and learners.
DEFAULT_SEED = 127
