"""A product-review data lake on PySpark: landing, validation, curation, serving and analysis."""

from starmere.lake import Lake
from starmere.session import build_session

__all__ = ["Lake", "build_session"]
