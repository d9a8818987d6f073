"""Top-k retrieval restricted to items within a radius of an anchor location."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastegrid.functions.geometry import (
    METRES_PER_DEGREE,
    distance_m,
    latitude_reach,
    longitude_reach,
)
from tastegrid.kernels.ranking import Mask, Matches
from tastegrid.operators.block_scan import Block, Exclusions
from tastegrid.operators.retrieval import exact_search, top_k_in_cells
from tastegrid.operators.spatial import cell_id
from tastegrid.sources.workspace import Sized

CELL_SIZE_IN_RADII = 6


def get_last_liked_locations(positives: DataFrame, locations: Sized) -> DataFrame:
    """Return the ``anchor_id`` and coordinates of each user's most recently liked item in ``locations``.

    Ties are broken by the lowest business id.
    """
    liked_locations = positives.join(locations.lookup, "business_id")
    latest = expr(
        "min(struct(-unix_micros(review_date) as age, business_id, latitude, longitude)) as last"
    )
    anchor_exprs = (
        "last.business_id as anchor_id",
        "last.latitude as anchor_lat",
        "last.longitude as anchor_lon",
    )
    return (
        liked_locations.groupBy("user_id")
        .agg(latest)
        .selectExpr("user_id", *anchor_exprs)
    )


def top_k_nearby(
    users: DataFrame, items: DataFrame, radius_m: float, k: int, exclusions: Exclusions
) -> DataFrame:
    """Return each user's top ``k`` items within ``radius_m`` of their anchor, with ``distance_m``.

    ``users`` is the output of ``get_last_liked_locations`` plus a ``vector``; ``items`` has an id, coordinates and a
    ``vector``. Each user is assigned to their anchor's grid cell, and each item is replicated to every cell within
    the radius.
    """
    cell_size = CELL_SIZE_IN_RADII * latitude_reach(radius_m)
    lat_margin = latitude_reach(radius_m)

    def index_sql(degrees: str) -> str:
        return f"floor(({degrees}) / {cell_size!r}D)"

    user_cells = users.selectExpr(
        "*", f"{cell_id('0', index_sql('anchor_lon'), index_sql('anchor_lat'))} as cell"
    )
    item_cells = (
        items.withColumn("margin", longitude_reach(radius_m, F.abs("latitude")))
        .selectExpr(
            "*",
            f"explode(sequence({index_sql('longitude - margin')}, {index_sql('longitude + margin')})) as x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({index_sql(f'latitude - {lat_margin!r}D')}, {index_sql(f'latitude + {lat_margin!r}D')})) as y",
        )
        .selectExpr(*items.columns, f"{cell_id('0', 'x', 'y')} as cell")
    )

    def search_within_radius(
        queries: Block, candidates: Block, limit: int, masks: list[Mask]
    ) -> Matches:
        anchor_lon, anchor_lat = (
            queries.rows[name].to_numpy()[:, None]
            for name in ("anchor_lon", "anchor_lat")
        )
        lon, lat = (
            candidates.rows[name].to_numpy() for name in ("longitude", "latitude")
        )

        def mask_outside_radius(
            scores: np.ndarray, rows: slice, columns: slice
        ) -> None:
            dx = np.cos(np.radians(anchor_lat[rows])) * (
                lon[columns] - anchor_lon[rows]
            )
            scores[
                dx**2 + (lat[columns] - anchor_lat[rows]) ** 2
                > (radius_m / METRES_PER_DEGREE) ** 2
            ] = -np.inf

        return exact_search(queries, candidates, limit, [*masks, mask_outside_radius])

    distance = distance_m(
        *map(col, ("anchor_lon", "anchor_lat", "longitude", "latitude"))
    )
    return top_k_in_cells(
        user_cells, item_cells, k, exclusions, search_within_radius
    ).withColumn("distance_m", distance)
