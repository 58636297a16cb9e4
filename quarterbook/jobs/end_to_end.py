"""End-to-end pipeline: ETL, warehouse load and dashboard."""

from pyspark.sql import DataFrame

from quarterbook.jobs import etl, warehouse
from quarterbook.sources import exports
from quarterbook.sources.store import Store


def run_end_to_end(
    pages: DataFrame, archives: DataFrame, registry_files: DataFrame, store: Store
) -> DataFrame:
    """Publish the exports, load them into the warehouse, then publish and return the dashboard.

    Each step overwrites its outputs, so an interrupted job can simply be rerun.
    """
    etl.run_etl(pages, archives, registry_files, store)
    release = store.current()
    warehouse.load_exports(
        release.locations(exports.REGISTRY),
        release.locations(exports.CONSOLIDATED),
        store,
    )
    return warehouse.get_or_build_dashboard(store)
