"""Point-in-polygon join between points and GeoJSON areas, using planar geometry.

Each area is indexed by the cells it overlaps in a grid whose cell size is close to its own, and each point by its cell
at every grid level in use. An equi-join on the cell finds candidates, and ray casting tests containment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import parse_json_object
from hearthline.operators.joins import salted_join
from hearthline.operators.rows import with_columns_once
from hearthline.sources.scratch import materialize

# A grid's level is the binary exponent of its cell width, so there are at most about a thousand levels.
MIN_GRID_LEVEL = -20

# Nested as polygons > rings > points > two coordinates. The first ring of each polygon is its exterior ring.
_POLYGONS_TYPE = "array<array<array<array<double>>>>"

_IS_WELL_FORMED_EXPR = """
    size(polygons) > 0 AND forall(flatten(flatten(polygons)), point ->
        abs(get(point, 0)) < 1e300 AND abs(get(point, 1)) < 1e300)
"""
_BOUNDING_BOXES_EXPR = """
    transform(polygons, rings -> named_struct(
        'west', array_min(transform(rings[0], point -> point[0])),
        'east', array_max(transform(rings[0], point -> point[0])),
        'south', array_min(transform(rings[0], point -> point[1])),
        'north', array_max(transform(rings[0], point -> point[1]))))
"""
_EDGES_EXPR = """
    transform(polygons, rings -> transform(rings, ring -> transform(ring, (point, place) -> named_struct(
        'x1', point[0], 'y1', point[1],
        'x2', ring[(place + 1) % size(ring)][0], 'y2', ring[(place + 1) % size(ring)][1]))))
"""
_GRID_LEVEL_EXPR = f"""
    greatest({MIN_GRID_LEVEL},
        ceil(log2(array_max(transform(_boxes, box -> greatest(box.east - box.west, box.north - box.south))))) - 1)
"""
_GRID_CELLS_EXPR = """
    array_distinct(flatten(flatten(transform(_boxes, box ->
        transform(sequence(floor(box.west / pow(2, _level)), floor(box.east / pow(2, _level))), across ->
            transform(sequence(floor(box.south / pow(2, _level)), floor(box.north / pow(2, _level))), up ->
                named_struct('_across', across, '_up', up)))))))
"""
# A ray from an interior point crosses the exterior ring an odd number of times, and each hole an even number of times.
_CONTAINS_POINT_EXPR = """
    exists(_boxes, box -> _x >= box.west AND _x <= box.east AND _y >= box.south AND _y <= box.north)
    AND exists(_edges, rings -> array_min(transform(rings, (ring, place) ->
        size(filter(ring, e -> (e.y1 > _y) != (e.y2 > _y) AND _x < e.x1 + (_y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)))
        % 2 = int(place = 0))))
"""


def _parse_geometries(areas_df: DataFrame, geojson_col: str) -> DataFrame:
    """Keep the areas that are a valid Polygon or MultiPolygon, and add their edges, bounding boxes and grid level."""
    geometry_type = F.col("geometry")["type"]
    coordinates = F.col("geometry")["coordinates"]
    polygons_json = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", F.format_string("[%s]", coordinates)
    )
    polygons = F.filter(
        F.from_json(polygons_json, _POLYGONS_TYPE),
        lambda rings: F.size(F.get(rings, 0)) > 2,
    )
    parsed_df = with_columns_once(
        with_columns_once(areas_df, geometry=parse_json_object(F.col(geojson_col))),
        polygons=polygons,
    )
    valid_df = parsed_df.filter(_IS_WELL_FORMED_EXPR).withColumns(
        {"_boxes": F.expr(_BOUNDING_BOXES_EXPR), "_edges": F.expr(_EDGES_EXPR)}
    )
    return valid_df.withColumn("_level", F.expr(_GRID_LEVEL_EXPR).cast("int")).drop(
        geojson_col, "geometry", "polygons"
    )


def join_points_to_polygons(
    points_df: DataFrame, x_col: str, y_col: str, areas_df: DataFrame, geojson_col: str
) -> DataFrame:
    """Join each point to every area that contains it, keeping columns from both sides.

    Areas may overlap and have holes. Text that is not a Polygon or MultiPolygon matches no points.
    """
    area_cells_df = materialize(
        _parse_geometries(areas_df, geojson_col).select(
            "*", F.inline(F.expr(_GRID_CELLS_EXPR))
        ),
        "area-cells",
    )
    levels = area_cells_df.agg(F.collect_set("_level")).first()[0]

    cell_width = F.pow(2, "_level")
    point_cells_df = (
        points_df.dropna(subset=[x_col, y_col])
        .select("*", F.col(x_col).alias("_x"), F.col(y_col).alias("_y"))
        .withColumn("_level", F.explode(F.lit(levels).cast("array<int>")))
        .withColumns(
            {
                "_across": F.floor(F.col(x_col) / cell_width),
                "_up": F.floor(F.col(y_col) / cell_width),
            }
        )
    )
    point_struct = F.struct(*points_df.columns)
    candidates_df = salted_join(
        point_cells_df,
        area_cells_df,
        ["_level", "_across", "_up"],
        spread_by=point_struct,
        how="inner",
    )
    return candidates_df.filter(_CONTAINS_POINT_EXPR).select(
        *points_df.columns, *(name for name in areas_df.columns if name != geojson_col)
    )
