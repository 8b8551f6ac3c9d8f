"""The single entry point for initial loads, daily loads, reruns and restarts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.plans.landing import LandingReport, land_documents
from tillstar.plans.settings import DEFAULTS, LoadSettings
from tillstar.plans.star import needs_refresh, refresh_star
from tillstar.sources.warehouse import Warehouse, drop_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. ``warehouse`` is a snapshot of the tables at the end of this load."""

    landing: LandingReport
    skipped: bool
    warehouse: Warehouse


def run_load(
    documents: DataFrame, folder: str, settings: LoadSettings = DEFAULTS
) -> LoadReport:
    """Land new documents in the warehouse at ``folder`` and refresh its star schema.

    ``documents`` needs a JSON ``body`` column, plus ``mongo_id`` unless the id should be parsed from the body. Loads
    share state only through the persisted tables. The refresh is skipped if no valid documents were read, the date
    floor is unchanged, and no earlier load left work pending.
    """
    if settings.start_from_scratch:
        drop_tables(documents.sparkSession, folder)
    warehouse = Warehouse(documents.sparkSession, folder)
    warehouse.create_missing_tables()

    landing_report = land_documents(documents, warehouse, settings)
    skipped = landing_report.valid_documents == 0 and not needs_refresh(
        warehouse, settings
    )
    if skipped:
        log.info("no new valid document: staging, dimensions and facts are skipped")
    else:
        refresh_star(warehouse, settings)
    return LoadReport(landing_report, skipped, warehouse)
