"""Spark jobs that turn nightly crawls of flat listings into a price history, marts and a price model."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
