"""Tillstar: a Spark sales data warehouse that loads JSON order lines into an hourly star schema."""

from tillstar.plans.load import LoadReport, run_load
from tillstar.plans.settings import LoadSettings
from tillstar.session import build_session
from tillstar.sources.warehouse import Warehouse

__all__ = ["LoadReport", "LoadSettings", "Warehouse", "build_session", "run_load"]
__version__ = "0.1.0"
