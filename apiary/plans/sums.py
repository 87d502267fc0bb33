"""County questions answered from stored sums of the fact.

The rankings and scorecards over all years need no single facts, only their sums per organism
version and location key.  A saved warehouse keeps these in the table ``fact_sums``.  After a
load, the sums of the new facts alone are added, so an answer costs as much as the load and
the number of organisms at places, however long the history is.

Every row of the table names the first and the last load of the fact that it covers.  The sums
are replaced in one step, so an update that stops halfway is made up for by the next one, and
no load counts twice.  A fact that was built anew starts with another load; its sums do too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.plans.questions import at_places, pair_sums, pest_ranking_of, scorecard_of
from apiary.sources.storage import CatalogTables

PAIR = ("OrganismKey", "LocationKey")


def update_sums(store: CatalogTables) -> DataFrame:
    """Brings ``fact_sums`` up to date with the fact of a saved warehouse, and returns it.

    Facts without an organism or a location take no part.
    """
    first, last = store.load_range("fact_observations")
    stored = store.read("fact_sums")
    covered = stored.select("first_load", "last_load").first() if stored is not None else None
    if covered == (first, last):
        return stored
    grows = covered is not None and covered.first_load == first
    new = store.loaded("fact_observations", after=covered.last_load if grows else 0).dropna(subset=list(PAIR))
    sums = pair_sums(new, PAIR)
    if grows:
        sums = sums.unionByName(stored.select(sums.columns)).groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in ("_s", "_n", "_r")])
    return store.replace("fact_sums", sums.withColumns({"first_load": F.lit(first).cast("long"), "last_load": F.lit(last).cast("long")}))


def _sums_at_places(store: CatalogTables, place_columns: Sequence[str]) -> DataFrame:
    return at_places(update_sums(store), store.read("dim_location"), store.read("dim_organism"), place_columns)


def saved_scorecard(store: CatalogTables, place_columns: Sequence[str] = ("County",)) -> DataFrame:
    """The scorecard of a saved warehouse; equals that of its whole fact."""
    return scorecard_of(_sums_at_places(store, place_columns), place_columns)


def saved_pest_ranking(store: CatalogTables, pest: str, k: int, descending: bool) -> DataFrame:
    """The counties of a saved warehouse with the lowest, or highest, mean load of a pest."""
    return pest_ranking_of(_sums_at_places(store, ("County",)), pest, k, descending)
