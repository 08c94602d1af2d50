"""Distributed point-in-polygon join on a uniform grid.

Spark has no spatial index, and a containment predicate alone would plan as
a nested-loop join.  Instead each point is given one grid cell and each
polygon is indexed under the cells for which it can decide containment, so
the join becomes an equi-join on the cell key:

* Each polygon edge is filed under the cells that its box touches, and under
  no others.  A cell also keeps, for each polygon, one constant that stands for
  all edges elsewhere, so a point is tested against the edges of its own
  cell only, and a cell deep inside a polygon needs no edges at all.
* One index row per cell carries all polygons of that cell.  A point joins
  exactly one index row, and a single higher-order expression evaluates all
  candidate polygons, so no pair is ever emitted twice and no per-point
  regrouping (shuffle) is needed after the join.
* Orientation tests are exact on the stored doubles (see
  :mod:`hailgrid.functions.geometry`), so points on shared borders, corners
  and hole boundaries are classified consistently.

The cell size is a power of two (exact cell arithmetic) derived from the
median polygon width.  The index is broadcast only when its estimated size
is below a limit; otherwise both sides are shuffled on the cell key and AQE
splits cells made hot by storms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.geometry import (
    INSIDE, KM_PER_DEGREE, ON_ALL, ON_EDGE, ON_STATE, ON_SUBSET, bbox, ring_edges_sql, orient_sign,
    tract_status_sql, vertex_count, with_edge_distance,
)
from hailgrid.session import checkpoint_dir, work_dir

# Rough in-memory bytes per indexed edge (six fields and array overhead).
BYTES_PER_INDEXED_EDGE = 64
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# Classified positions broadcast back to report rows: about 170 bytes each, so 1.5M stay near 256 MB.
DEFAULT_POSITION_BROADCAST_ROWS = 1_500_000


def tract_edges(tracts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per polygon edge: ``GEOID, STATEFP, x1, y1, x2, y2`` (null geometry gives none).

    Columns named in ``keep`` are carried along.
    """
    cols = ["GEOID", "STATEFP", *keep]
    parts = tracts.where(F.col("geometry").isNotNull()).select(*cols, F.explode("geometry").alias("part"))
    rings = parts.select(*cols, F.explode("part").alias("ring"))
    return rings.select(*cols, F.explode(F.expr(ring_edges_sql("ring"))).alias("e")) \
        .select(*cols, "e.x1", "e.y1", "e.x2", "e.y2")


def normalized_edges(edges: DataFrame) -> DataFrame:
    """Edges with endpoints ordered so that ``(x1, y1)`` is the smaller by x, then y."""
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") <= F.col("y2")))
    return edges.select(
        *[c for c in edges.columns if c not in ("x1", "y1", "x2", "y2")],
        F.when(first, F.col("x1")).otherwise(F.col("x2")).alias("x1"),
        F.when(first, F.col("y1")).otherwise(F.col("y2")).alias("y1"),
        F.when(first, F.col("x2")).otherwise(F.col("x1")).alias("x2"),
        F.when(first, F.col("y2")).otherwise(F.col("y1")).alias("y2"),
    )


def split_edges(edges: DataFrame, cell_size: float, scope: tuple[str, ...] = ()) -> DataFrame:
    """Normalised ``edges`` cut at every end of another edge of the same ``scope`` that lies on them exactly.

    Neighbours that draw a common border with different corners have equal edges afterwards.  Edges meet
    corners by grid cell.  They are read twice, so they should come from a table.
    """
    key = [*scope, "x1", "y1", "x2", "y2"]
    corners = edges.select(*scope, F.explode(F.array(*[F.struct(F.col(f"x{i}").alias("px"), F.col(f"y{i}").alias("py")) for i in (1, 2)])).alias("p")) \
        .select(*scope, "p.*").distinct().withColumns({"cx": F.floor(F.col("px") / cell_size), "cy": F.floor(F.col("py") / cell_size)})
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    filed = edges.select(*key).distinct() \
        .withColumn("cx", F.explode(F.sequence(F.floor(F.col("x1") / cell_size), F.floor(F.col("x2") / cell_size)))) \
        .withColumn("cy", F.explode(F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))))
    inside = F.col("px").between(F.col("x1"), F.col("x2")) & F.col("py").between(low, high)
    end = ((F.col("px") == F.col("x1")) & (F.col("py") == F.col("y1"))) | ((F.col("px") == F.col("x2")) & (F.col("py") == F.col("y2")))
    cuts = filed.join(corners, [*scope, "cx", "cy"]).where(inside & ~end & (orient_sign("x1", "y1", "x2", "y2", "px", "py") == 0)) \
        .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("px", "py"))).alias("_cuts"))
    # Normalised edges run in the order of x, then y, and so do sorted corners.
    ends = [F.array(F.struct(F.col(f"x{i}").alias("px"), F.col(f"y{i}").alias("py"))) for i in (1, 2)]
    corners_on = F.concat(ends[0], F.coalesce("_cuts", F.slice(ends[0], 1, 0)), ends[1])
    pieces = F.zip_with(F.slice("_on", 1, F.size("_on") - 1), F.slice("_on", 2, F.size("_on") - 1), lambda a, b: F.struct(
        a["px"].alias("x1"), a["py"].alias("y1"), b["px"].alias("x2"), b["py"].alias("y2")))
    others = [c for c in edges.columns if c not in ("x1", "y1", "x2", "y2")]
    return edges.join(cuts, key, "left").withColumn("_on", corners_on).select(*others, F.explode(pieces).alias("_e")).select(*others, "_e.*")


def flag_outline_edges(edges: DataFrame) -> DataFrame:
    """Add ``oa`` / ``os`` / ``oc``: the edge occurs once among all polygons / among its
    state's polygons / among the polygons of the subset (column ``in_subset``).

    Neighbouring polygons share identical vertices along common borders, so
    an edge seen once is on the outline of the union.  All windows share the
    partitioning on the edge key, so this costs one shuffle of the edges.
    """
    n = normalized_edges(edges)
    key = ["x1", "y1", "x2", "y2"]
    in_subset = F.col("in_subset")
    return n.withColumn("oa", F.count(F.lit(1)).over(Window.partitionBy(*key)) == 1) \
            .withColumn("os", F.count(F.lit(1)).over(Window.partitionBy(*key, "STATEFP")) == 1) \
            .withColumn("oc", in_subset & (F.sum(in_subset.cast("int")).over(Window.partitionBy(*key)) == 1))


def outline_edges(tracts: DataFrame, scope_by_state: bool) -> DataFrame:
    """Outline of the union of ``tracts`` as a table of edges counted once.

    With ``scope_by_state`` the count runs per STATEFP; otherwise over all.
    """
    n = normalized_edges(tract_edges(tracts))
    keys = ["x1", "y1", "x2", "y2"] + (["STATEFP"] if scope_by_state else [])
    return n.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")


@dataclass
class SpatialIndex:
    """Grid index of polygons: one row per cell with the polygons deciding that cell."""

    cells: DataFrame
    cell_size: float
    broadcast: bool

    def _joinable(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast else self.cells

    def classify(self, points: DataFrame, lon: str = "Lon", lat: str = "Lat",
                 name: str = "_loc") -> DataFrame:
        """Add struct column ``name`` describing where each point lies.

        Fields: ``g`` / ``st`` -- GEOID and STATEFP of the polygon strictly
        containing the point (null if none); ``b`` -- the point is on some
        polygon's boundary; ``oa`` -- on an edge of the overall outline;
        ``bs`` / ``os`` -- states on whose polygon boundary / state outline
        the point lies; ``gc`` / ``bc`` / ``occ`` -- the same for the subset
        of polygons the index was built with (strictly inside one, on the
        boundary of one, on the subset's outline).  Every input row is kept
        exactly once.
        """
        s = self.cell_size
        finite = (F.col(lon).isNotNull() & F.col(lat).isNotNull()
                  & ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat))
                  & (F.abs(F.col(lon)) < float("inf")) & (F.abs(F.col(lat)) < float("inf")))
        p = points.withColumn("_pcx", F.when(finite, F.floor(F.col(lon) / F.lit(s)))) \
                  .withColumn("_pcy", F.when(finite, F.floor(F.col(lat) / F.lit(s))))
        idx = self._joinable().withColumnRenamed("cx", "_icx").withColumnRenamed("cy", "_icy")
        j = p.join(idx, (F.col("_pcx") == F.col("_icx")) & (F.col("_pcy") == F.col("_icy")), "left")
        j = j.withColumn("_east", (F.col("_pcx") + 1) * F.lit(s))
        status = F.expr(point_status_sql("_tracts", lon, lat, "_east"))
        return j.withColumn(name, status).drop("_pcx", "_pcy", "_icx", "_icy", "_east", "_tracts")

    def classify_rows(self, rows: DataFrame, lon: str = "Lon", lat: str = "Lat", name: str = "_loc",
                      broadcast_limit_rows: int = DEFAULT_POSITION_BROADCAST_ROWS) -> DataFrame:
        """:meth:`classify` for large row sets: each distinct position is classified once.

        Distinct positions are classified where their shuffle put them
        and checkpointed to the shared checkpoint folder.  When their count
        is within ``broadcast_limit_rows`` they are broadcast back to the
        rows, which then never move; otherwise rows and positions are
        shuffled on the position.
        """
        spark = rows.sparkSession
        checkpoint_dir(spark)
        positions = rows.select(F.col(lon).alias("_plon"), F.col(lat).alias("_plat")) \
            .where(F.col("_plon").isNotNull() & F.col("_plat").isNotNull()).distinct()
        classified = self.classify(positions, "_plon", "_plat", name).checkpoint(eager=True)
        n = classified.count()
        side = F.broadcast(classified) if n <= broadcast_limit_rows else classified
        cond = (F.col(lon) == F.col("_plon")) & (F.col(lat) == F.col("_plat"))
        return rows.join(side, cond, "left").drop("_plon", "_plat")

    def locate(self, points: DataFrame, lon: str = "Lon", lat: str = "Lat", rows: bool = False) -> DataFrame:
        """Inner join of points with the polygon strictly containing them: adds ``GEOID, STATEFP``.

        With ``rows`` the points are report rows and go through :meth:`classify_rows`.
        """
        c = self.classify_rows(points, lon, lat, "_loc") if rows else self.classify(points, lon, lat, "_loc")
        return c.where(F.col("_loc.g").isNotNull()) \
                .withColumn("GEOID", F.col("_loc.g")).withColumn("STATEFP", F.col("_loc.st")) \
                .drop("_loc")

    def near(self, points: DataFrame, km: float, lon: str = "Lon", lat: str = "Lat") -> DataFrame:
        """Every polygon within ``km`` of each point: adds ``GEOID, STATEFP, km, inside``.

        Distance is planar, scaled at the point's latitude, and 0 inside the polygon; ``inside`` is strict.
        Each distinct position is measured once.  It looks at blocks of cells about as wide as the distance, so
        it meets a few of them however small the cells are.
        """
        ends = self.cells.agg(F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy")).first()
        keys = points.columns
        # A little more than the distance, as rounding must not hide an edge just within it.
        reach = km * 1.0001 / KM_PER_DEGREE
        cells = 2 ** max(0, math.ceil(math.log2(reach / self.cell_size))) if reach > 0 else 1
        positions = points.select(F.col(lon).alias("_plon"), F.col(lat).alias("_plat")).distinct()
        within = self.classify(positions, "_plon", "_plat").where("_loc.g IS NOT NULL") \
            .select("_plon", "_plat", F.col("_loc.g").alias("g"), F.col("_loc.st").alias("s"), F.lit(0.0).alias("km"), F.lit(True).alias("inside"))
        measured = within
        if ends[0] is not None:
            up, across = F.lit(reach), F.lit(reach) / F.greatest(F.abs(F.cos(F.radians("_plat"))), F.lit(1e-9))

            def side(position: str, by: Column, low: int, high: int) -> Column:
                first, last = ((F.col(position) + d) / F.lit(self.cell_size * cells) for d in (-by, by))
                touched = F.sequence(F.floor(F.greatest(first, F.lit(float(low)))), F.floor(F.least(last, F.lit(float(high)))))
                return F.when((last >= low) & (first < high + 1), touched)
            low_x, high_x, low_y, high_y = (end // cells for end in ends)
            around = positions.withColumn("_bx", F.explode(side("_plon", across, low_x, high_x))) \
                .withColumn("_by", F.explode(side("_plat", up, low_y, high_y)))
            apart = (F.greatest("x1", "x2") < F.col("_plon") - across) | (F.least("x1", "x2") > F.col("_plon") + across) \
                | (F.greatest("y1", "y2") < F.col("_plat") - up) | (F.least("y1", "y2") > F.col("_plat") + up)
            edges = around.join(self._edges_by_block(cells), ["_bx", "_by"]).where(~apart)
            measured = with_edge_distance(edges, "_plon", "_plat") \
                .select("_plon", "_plat", "g", "s", "km", F.lit(False).alias("inside")).unionByName(within)
        near = measured.groupBy("_plon", "_plat", F.col("g").alias("GEOID"), F.col("s").alias("STATEFP")) \
            .agg(F.min("km").alias("km"), F.max("inside").alias("inside")).where(F.col("km") <= km)
        return points.join(near, (F.col(lon) == F.col("_plon")) & (F.col(lat) == F.col("_plat"))) \
            .select(*keys, "GEOID", "STATEFP", "km", "inside")

    def _edges_by_block(self, cells: int) -> DataFrame:
        """Polygon edges (``g, s, x1, y1, x2, y2``), filed under each block of ``cells`` by ``cells`` cells that they touch."""
        return self.cells.select(*[F.floor(F.col(f"c{a}") / cells).alias(f"_b{a}") for a in "xy"], F.explode("_tracts").alias("t")) \
            .select("_bx", "_by", F.col("t.g").alias("g"), F.col("t.s").alias("s"), F.explode("t.edges").alias("e")) \
            .select("_bx", "_by", "g", "s", "e.x1", "e.y1", "e.x2", "e.y2")


def point_status_sql(tracts: str, px: str, py: str, east: str) -> str:
    """SQL folding a point over the polygons of its cell (see :meth:`SpatialIndex.classify`)."""
    init = ("named_struct('g', CAST(NULL AS STRING), 'st', CAST(NULL AS STRING), 'b', false, 'oa', false, "
            "'bs', CAST(array() AS ARRAY<STRING>), 'os', CAST(array() AS ARRAY<STRING>), "
            "'gc', false, 'bc', false, 'occ', false)")
    def has(bits: int) -> str:
        return f"(pr & {bits}) != 0"

    inside, on = f"(pr & {INSIDE | ON_EDGE}) = {INSIDE}", has(ON_EDGE)
    fold = (
        f"aggregate(array({tract_status_sql('pt.edges', 'pt.odd', px, py, east)}), pa, (pb, pr) -> "
        f"CASE WHEN pr = 0 THEN pb ELSE named_struct("
        f"'g', CASE WHEN {inside} THEN pt.g ELSE pb.g END, "
        f"'st', CASE WHEN {inside} THEN pt.s ELSE pb.st END, "
        f"'b', pb.b OR {on}, 'oa', pb.oa OR {has(ON_ALL)}, "
        f"'bs', CASE WHEN {on} THEN array_union(pb.bs, array(pt.s)) ELSE pb.bs END, "
        f"'os', CASE WHEN {has(ON_STATE)} THEN array_union(pb.os, array(pt.s)) ELSE pb.os END, "
        f"'gc', CASE WHEN {inside} THEN pt.c ELSE pb.gc END, "
        f"'bc', pb.bc OR ({on} AND pt.c), 'occ', pb.occ OR {has(ON_SUBSET)}) END)"
    )
    return f"CASE WHEN {tracts} IS NULL THEN {init} ELSE aggregate({tracts}, {init}, (pa, pt) -> {fold}) END"


def covered_all(status: str = "_loc") -> Column:
    """Interior of the union of all polygons: strictly inside one, or on a shared border off the outline."""
    s = F.col(status)
    return s["g"].isNotNull() | (s["b"] & ~s["oa"])


def covered_subset(status: str = "_loc") -> Column:
    """Interior of the union of the index's polygon subset (all polygons when none was given)."""
    s = F.col(status)
    return s["gc"] | (s["bc"] & ~s["occ"])


def covering_states(status: str = "_loc") -> Column:
    """States whose own polygon union holds the point in its interior."""
    s = F.col(status)
    inside = F.when(s["st"].isNotNull(), F.array(s["st"])).otherwise(F.array().cast("array<string>"))
    return F.array_union(inside, F.array_except(s["bs"], s["os"]))


def choose_cell_size(median_width: float | None) -> float:
    """Power-of-two cell size near a quarter of the median polygon width.

    Smaller cells shorten the edge lists a point is tested against (cost
    per point) at the price of filing each edge under more cells (index
    size); a quarter width measured best on the test tables.
    """
    if median_width is None or not (median_width > 0) or math.isinf(median_width):
        return 1.0
    k = round(math.log2(median_width / 4.0))
    return 2.0 ** max(-14, min(4, k))


def build_index(tracts: DataFrame, with_outline: bool = False, cell_size: float | None = None,
                broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> SpatialIndex:
    """Build the grid index of ``tracts`` (columns ``GEOID, STATEFP, geometry``; one row per GEOID).

    An optional boolean column ``in_subset`` marks a subset of the polygons
    whose union is tracked as well (see :func:`covered_subset`); without it
    the subset is every polygon.  One small aggregate over the polygons picks
    the cell size and estimates the index size, which decides whether the
    index is broadcast.
    """
    if "in_subset" not in tracts.columns:
        tracts = tracts.withColumn("in_subset", F.lit(True))
    t = tracts.where(F.col("geometry").isNotNull()).select("GEOID", "STATEFP", "geometry", "in_subset") \
              .withColumn("_bb", bbox("geometry"))
    width, height = F.col("_bb.x1") - F.col("_bb.x0"), F.col("_bb.y1") - F.col("_bb.y0")
    stats = t.agg(F.percentile_approx(width, 0.5).alias("w"), F.sum(vertex_count("geometry")).alias("v"),
                  F.sum(width * height).alias("area")).first()
    s = cell_size or choose_cell_size(stats["w"])
    # An edge is filed once, or twice if it crosses a side of a cell; polygons fill up to their boxes with cells.
    estimate = BYTES_PER_INDEXED_EDGE * (2 * (stats["v"] or 0) + (stats["area"] or 0.0) / s ** 2)
    e = tract_edges(t, keep=("in_subset",))
    if with_outline:
        folder = work_dir(tracts.sparkSession, "outline-edges")
        flag_outline_edges(e).write.parquet(f"{folder}/flagged")
        e = tracts.sparkSession.read.parquet(f"{folder}/flagged")
        # Edges without an equal one may still have a neighbour that draws the border with other corners.
        e = e.where(~F.col("oa")).unionByName(flag_outline_edges(split_edges(e.where("oa").drop("oa", "os", "oc"), s)))
    else:
        e = e.withColumn("oa", F.lit(False)).withColumn("os", F.lit(False)).withColumn("oc", F.lit(False))
    e = e.withColumns({name: F.floor(f(*ends) / F.lit(s)) for name, f, ends in (
        ("west", F.least, ("x1", "x2")), ("east", F.greatest, ("x1", "x2")),
        ("south", F.least, ("y1", "y2")), ("north", F.greatest, ("y1", "y2")))})
    polygon = ["GEOID", "STATEFP", "in_subset"]
    bits = F.lit(ON_EDGE) + sum(F.col(flag).cast("int") * bit for flag, bit in (("oa", ON_ALL), ("os", ON_STATE), ("oc", ON_SUBSET)))
    filed = e.withColumn("cx", F.explode(F.sequence("west", "east"))).withColumn("cy", F.explode(F.sequence("south", "north"))) \
        .select("cx", "cy", *polygon, F.struct("x1", "y1", "x2", "y2", bits.alias("bits")).alias("edge"), F.lit(0).alias("odd"))
    cells = filed.unionByName(odd_cells(e, polygon), allowMissingColumns=True).repartition("cx", "cy") \
        .groupBy("cx", "cy", *polygon).agg(F.collect_list("edge").alias("edges"), F.max("odd").alias("odd")) \
        .groupBy("cx", "cy").agg(F.collect_list(F.struct(
            F.col("GEOID").alias("g"), F.col("STATEFP").alias("s"), F.col("in_subset").alias("c"), "odd", "edges")).alias("_tracts"))
    return SpatialIndex(cells=cells, cell_size=s, broadcast=estimate <= broadcast_limit_bytes)


def odd_cells(edges: DataFrame, polygon: list[str]) -> DataFrame:
    """Cells whose polygon has an odd number of edges that lie in rows further north and cross the cell's east side, extended.

    For a point in a cell, the ends of all edges of a closed polygon in the quadrant north of the point and east of
    the cell are even in number.  Edges that touch the cell are looked at with the point.  Of the others, those in the cell's
    own row have as many ends there as the ray to +x crosses edges, give or take two, and those further south have none.
    What remains are the edges counted here, so they are the constant between a cell's count and "inside".
    """
    crossings = edges.where("west < east").select(*polygon, F.explode(F.sequence("west", F.col("east") - 1)).alias("cx"), "south") \
        .groupBy(*polygon, "cx", "south").agg((F.count("*") % 2).alias("n")).where("n = 1") \
        .groupBy(*polygon, "cx").agg(F.collect_list("south").alias("rows"))
    return crossings.withColumn("cy", F.explode(F.sequence(F.array_min("rows"), F.array_max("rows") - 1))) \
        .where(F.size(F.filter("rows", lambda row: row > F.col("cy"))) % 2 == 1) \
        .select("cx", "cy", *polygon, F.lit(1).alias("odd"))
