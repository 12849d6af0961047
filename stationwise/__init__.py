"""Load, store, roll up and audit temperature readings from station networks with Spark."""

from stationwise.model import Model
from stationwise.settings import Period, Thresholds

__all__ = ["Model", "Period", "Thresholds"]
