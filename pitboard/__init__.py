"""Championship analytics on PySpark: from raw results and standings to chart data."""

from pitboard.config import Scope
from pitboard.plans.championship import Championship

__all__ = ["Championship", "Scope"]
