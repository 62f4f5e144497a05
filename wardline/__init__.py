"""Spark-based cohort extracts, data quality checks, reports and models for a clinical warehouse."""

from wardline.plans.cohort import Study
from wardline.plans.extract import Extract, Selection
from wardline.session import start_session
from wardline.sources.database import Database
from wardline.sources.store import TableStore
from wardline.sources.warehouse import Warehouse

__all__ = [
    "Database",
    "Extract",
    "Selection",
    "Study",
    "TableStore",
    "Warehouse",
    "start_session",
]
