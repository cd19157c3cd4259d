"""Exact k-nearest-neighbor search over places of any spatial density.

No single grid resolution suits both dense and sparse regions. Each place first gets an upper bound
on its search radius from its neighbors along a Z-order curve, then searches a grid whose cells are
about that size. Places that search at the same scale are roughly that far apart, so each candidate
is compared with only a few of them per scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    floor,
    get,
    lit,
    log2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from veleta.functions import geo
from veleta.functions.numeric import round_float_error
from veleta.operators.slicing import prepare_for_skew_join, repartition_across_cores
from veleta.operators.versions import top_n_per_key
from veleta.sources.scratch import materialize

_COORDINATE_COLUMNS = ("latitud", "longitud")
_Z_ORDER_STEPS = 2**31 - 1


def find_nearest_places(
    places: DataFrame, k: int, query_places: DataFrame | None = None
) -> DataFrame:
    """Find the `k` nearest neighbors of each place, breaking ties by ascending name.

    `places` must have a unique `nombre` and a valid `latitud` and `longitud`. Returns `nombre`,
    `neighbor_rank`, `neighbor` and `distance_km`, for all places or for the `query_places` subset.
    """
    # Places with identical coordinates share one search, whose result includes that location. Only
    # the first `k + 1` of them by name can be returned, since the rest always lose the tie-break.
    limit = k + 1
    top_per_site = top_n_per_key(
        places, _COORDINATE_COLUMNS, ["nombre"], limit, "on_site"
    )
    candidates = materialize(
        repartition_across_cores(_with_search_radius(top_per_site, k))
    )
    point = _point()
    cell_size = F.pow(2.0, col("scale"))
    sites = candidates.filter(col("on_site") == 1).select(
        *_COORDINATE_COLUMNS, "radius", "scale"
    )
    if query_places is not None:
        places = query_places
        sites = sites.join(query_places, list(_COORDINATE_COLUMNS), "left_semi")
    search_cells = geo.with_cubes_near(sites, point, col("radius"), cell_size)

    # Scales are powers of two between a centimetre and the Earth's diameter: a few dozen at most.
    scales = sites.agg(collect_set("scale")).scalar()
    candidate_cells = (
        candidates.withColumn("scales", scales)
        .withColumn("scale", explode("scales"))
        .withColumns(
            {
                "cube": geo.cube_of(point, cell_size),
                "other": struct("nombre", *_COORDINATE_COLUMNS),
            }
        )
        .select("scale", "cube", "other")
    )

    other = col("other")
    distance = geo.surface_km(
        col("latitud"), col("longitud"), other.latitud, other.longitud
    )
    pairs = search_cells.join(candidate_cells, ["scale", "cube"]).select(
        *_COORDINATE_COLUMNS,
        other.nombre.alias("neighbor"),
        distance.alias("distance_km")
    )
    distance_order = [round_float_error(col("distance_km")), "neighbor"]
    site_neighbors = prepare_for_skew_join(
        top_n_per_key(pairs, _COORDINATE_COLUMNS, distance_order, limit, "site_rank")
    )
    neighbors = places.join(site_neighbors, list(_COORDINATE_COLUMNS)).filter(
        col("neighbor") != col("nombre")
    )
    ranked = top_n_per_key(neighbors, ["nombre"], ["site_rank"], k, "neighbor_rank")
    return ranked.select("nombre", "neighbor_rank", "neighbor", "distance_km")


def _point() -> Column:
    return geo.point(col("latitud"), col("longitud"))


def _with_search_radius(places: DataFrame, k: int) -> DataFrame:
    """Add a `radius` guaranteed to contain the `k` nearest neighbors, and its grid `scale`."""
    z_order_window = Window.partitionBy("stretch").orderBy("z_order")
    point = col("at")
    adjacent_points = collect_list(point).over(z_order_window.rowsBetween(-k, k))
    distances = transform("beside", lambda other: geo.straight_km(point, other))
    kth_distance = get(sort_array(distances), k)
    radius = coalesce(kth_distance, lit(2 * geo.EARTH_RADIUS_KM)) + geo.SLACK_KM
    return (
        places.withColumn("z_order", _z_order())
        .repartitionByRange("z_order")
        .withColumns({"stretch": spark_partition_id(), "at": _point()})
        .withColumn("beside", adjacent_points)
        .withColumn("radius", radius)
        .select(*places.columns, "radius", ceil(log2(2 * col("radius"))).alias("scale"))
    )


def _z_order() -> Column:
    """Interleave latitude and longitude bits into a key that sorts most nearby places together."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit before each one.
        return conv(F.bin(floor(fraction * _Z_ORDER_STEPS)), 4, 10).cast("long")

    return spread_bits((col("latitud") + 90) / 360) * 2 + spread_bits(
        (col("longitud") + 180) / 360
    )
