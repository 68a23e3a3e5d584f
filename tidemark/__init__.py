"""tidemark: keep a regression model current on changing market data, on Spark.

The library splits bar observations into an immediate feature stream and a
delayed labelled stream, fits a standardised linear model on history, keeps
updating it as labels arrive, publishes every version to a model registry
table, and scores tables or streams with a fixed, latest or point-in-time
model.  Everything runs as DataFrame / Structured Streaming jobs.
"""

from tidemark.config import configure_session

__all__ = ["configure_session"]
