"""Clean, rank, search and analyse a rated film catalog on Apache Spark."""

from reelrank.errors import InvalidPatternError, RejectedRowsError
from reelrank.plans.catalog import (
    catalog_movies,
    catalog_rows,
    read_catalog,
    write_serving,
)
from reelrank.plans.loading import load_movies, load_ratings
from reelrank.plans.rebuild import ResumableRebuild, rebuild_warehouse, search_warehouse
from reelrank.plans.routines import register_routines
from reelrank.plans.search import Search, search
from reelrank.plans.staging import staged_means, staged_movies
from reelrank.sources.warehouse import Warehouse

__all__ = [
    "InvalidPatternError",
    "RejectedRowsError",
    "ResumableRebuild",
    "Search",
    "Warehouse",
    "catalog_movies",
    "catalog_rows",
    "load_movies",
    "load_ratings",
    "read_catalog",
    "rebuild_warehouse",
    "register_routines",
    "search",
    "search_warehouse",
    "staged_means",
    "staged_movies",
    "write_serving",
]
