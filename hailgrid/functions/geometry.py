"""Geometry as plain Spark arrays, with exact predicates.

Polygons are ``array<array<array<array<double>>>>``: parts, rings (the first
ring of a part is its shell, the others holes), vertices, ``[lon, lat]``.
Spark has no enabled geometry type, so the predicates below are written as
SQL higher-order functions over those arrays and run inside the JVM.

Orientation of a point against an edge is decided exactly on the stored
doubles.  The fast path is the floating-point cross product guarded by a
forward error bound; only when the product lies inside that bound is the
sign recomputed exactly with error-free transformations (Veltkamp split,
Dekker product, Knuth two-sum) and an expansion sum.  The exact branch sits
inside a ``CASE`` and is evaluated only for near-degenerate edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative error bound of the floating-point orientation determinant:
# (3 + 16 eps) eps with eps = 2^-53.
ORIENT_ERROR_BOUND = (3.0 + 16.0 * 2.0 ** -53) * 2.0 ** -53

# Veltkamp splitter for doubles: 2^27 + 1.
SPLITTER = 134217729.0


def _lit(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _two_product_sql(a: str, b: str) -> tuple[str, str]:
    """Exact product ``a * b = hi + lo`` of two leaf expressions."""
    s = _lit(SPLITTER)
    hi = f"({a} * {b})"
    ah = f"(({s} * {a}) - (({s} * {a}) - {a}))"
    al = f"({a} - {ah})"
    bh = f"(({s} * {b}) - (({s} * {b}) - {b}))"
    bl = f"({b} - {bh})"
    err = f"((({hi} - ({ah} * {bh})) - ({al} * {bh})) - ({ah} * {bl}))"
    lo = f"(({al} * {bl}) - {err})"
    return hi, lo


def exact_orient_sign_sql(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Exact sign of ``(bx-ax)*(py-ay) - (by-ay)*(px-ax)`` as a SQL int expression.

    The determinant expands into six products of input doubles; each product
    becomes two doubles exactly, and the twelve terms are summed into a
    non-overlapping expansion whose largest non-zero component has the sign
    of the exact sum.
    """
    products = [
        (bx, py), (f"(-{bx})", ay), (f"(-{ax})", py),
        (f"(-{by})", px), (by, ax), (ay, px),
    ]
    terms = []
    for a, b in products:
        hi, lo = _two_product_sql(a, b)
        terms += [hi, lo]
    arr = "array(" + ", ".join(terms) + ")"
    q, x = "gq.q", "gx"
    two_sum_err = f"(({q} - (({q} + {x}) - (({q} + {x}) - {q}))) + ({x} - (({q} + {x}) - {q})))"
    grow = (
        f"aggregate(ge, named_struct('q', gt, 'h', CAST(array() AS ARRAY<DOUBLE>)), "
        f"(gq, gx) -> named_struct('q', {q} + {x}, 'h', concat(gq.h, array({two_sum_err}))), "
        f"gq -> concat(gq.h, array(gq.q)))"
    )
    expansion = f"aggregate({arr}, CAST(array() AS ARRAY<DOUBLE>), (ge, gt) -> {grow})"
    return (f"aggregate({expansion}, 0, (gs, gv) -> "
            f"CASE WHEN gv > 0 THEN 1 WHEN gv < 0 THEN -1 ELSE gs END)")


def orient_sign_sql(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Sign (-1, 0, 1) of the orientation of ``p`` against the edge ``a -> b``.

    Positive when ``p`` lies to the left of the directed edge.  Arguments are
    SQL expressions of plain column or field references.
    """
    bound = _lit(ORIENT_ERROR_BOUND)
    exact = exact_orient_sign_sql(ax, ay, bx, by, px, py)
    return (
        f"aggregate(array(named_struct('l', ({bx} - {ax}) * ({py} - {ay}), "
        f"'r', ({by} - {ay}) * ({px} - {ax}))), 0, (oz, od) -> "
        f"CASE WHEN od.l - od.r > {bound} * (abs(od.l) + abs(od.r)) THEN 1 "
        f"WHEN od.r - od.l > {bound} * (abs(od.l) + abs(od.r)) THEN -1 "
        f"WHEN od.l = 0 AND od.r = 0 THEN 0 "
        f"ELSE {exact} END)"
    )


def orient_sign(ax, ay, bx, by, px, py) -> Column:
    """``Column`` version of :func:`orient_sign_sql` over column names."""
    return F.expr(orient_sign_sql(ax, ay, bx, by, px, py))


# What a point can be to a polygon, as bits: inside by parity, on an edge, and on an edge of the outline
# of the whole coverage, of its state's, and of the index's subset.
INSIDE, ON_EDGE, ON_ALL, ON_STATE, ON_SUBSET = 1, 2, 4, 8, 16


def tract_status_sql(edges: str, odd: str, px: str, py: str, east: str) -> str:
    """Bits telling where point ``(px, py)`` lies to a polygon, from the polygon's edges in the point's grid cell.

    An edge is a struct of its ends and ``bits``, what a point on it is.  INSIDE says nothing about a point on an edge.

    The parity counts the edges that a ray from the point to +x crosses, and the edge ends north of the point and
    not west of ``east``, the cell's east side.  The ends make up for the edges of other cells: all over the
    cell, the count differs from "inside" by the same parity ``odd``, which the index keeps
    (see :func:`hailgrid.operators.spatial.odd_cells`).  Only edges that straddle the point's latitude or whose
    box holds the point need an orientation.
    """
    straddle = f"((te.y1 > {py}) != (te.y2 > {py}))"
    inbox = (f"({py} >= least(te.y1, te.y2) AND {py} <= greatest(te.y1, te.y2) "
             f"AND {px} >= least(te.x1, te.x2) AND {px} <= greatest(te.x1, te.x2))")
    ends = f"((te.x1 >= {east} AND te.y1 > {py}) != (te.x2 >= {east} AND te.y2 > {py}))"
    sign = orient_sign_sql("te.x1", "te.y1", "te.x2", "te.y2", px, py)
    crossed = f"({straddle} AND (tg > 0) = (te.y2 > te.y1))"
    step = (f"aggregate(array({sign}), ts, (tz, tg) -> CASE WHEN tg = 0 AND {inbox} THEN tz | te.bits "
            f"WHEN {crossed} != {ends} THEN tz ^ {INSIDE} ELSE tz END)")
    return (f"aggregate({edges}, {odd}, (ts, te) -> CASE WHEN {straddle} OR {inbox} THEN {step} "
            f"WHEN {ends} THEN ts ^ {INSIDE} ELSE ts END)")


# Kilometres of one degree of latitude; one of longitude is shorter by the cosine of the latitude.
KM_PER_DEGREE = 111.32


def with_edge_distance(pairs: DataFrame, px: str, py: str) -> DataFrame:
    """Add ``km`` from point ``(px, py)`` to the edge ``x1, y1, x2, y2`` of its row, on a plane scaled at the point."""
    across = F.cos(F.radians(py)) * KM_PER_DEGREE
    ends = pairs.withColumns({f"_{end}{axis}_": (F.col(f"{axis}{n}") - F.col(at)) * scale for end, n in (("a", 1), ("b", 2))
                              for axis, at, scale in (("x", px, across), ("y", py, F.lit(KM_PER_DEGREE)))}) \
        .withColumns({"_dx": F.expr("_bx_ - _ax_"), "_dy": F.expr("_by_ - _ay_")})
    # From the point, the edge runs away from its first end, towards its second, or past.
    squared = F.expr("CASE WHEN _ax_ * _dx + _ay_ * _dy >= 0 THEN _ax_ * _ax_ + _ay_ * _ay_ "
                     "WHEN _bx_ * _dx + _by_ * _dy <= 0 THEN _bx_ * _bx_ + _by_ * _by_ "
                     "ELSE pow(_ax_ * _dy - _ay_ * _dx, 2) / (_dx * _dx + _dy * _dy) END")
    return ends.withColumn("km", F.sqrt(squared)).drop("_ax_", "_ay_", "_bx_", "_by_", "_dx", "_dy")


def ring_edges_sql(ring: str) -> str:
    """Edges ``struct<x1,y1,x2,y2>`` of a vertex list, closing it if open, skipping zero-length ones."""
    closed = (f"CASE WHEN size({ring}) > 0 AND ({ring}[0][0] != {ring}[size({ring}) - 1][0] "
              f"OR {ring}[0][1] != {ring}[size({ring}) - 1][1]) "
              f"THEN concat({ring}, array({ring}[0])) ELSE {ring} END")
    return (
        f"filter(transform(sequence(1, greatest(size({closed}) - 1, 0)), i -> "
        f"CASE WHEN size({closed}) < 2 THEN NULL ELSE named_struct("
        f"'x1', {closed}[i - 1][0], 'y1', {closed}[i - 1][1], "
        f"'x2', {closed}[i][0], 'y2', {closed}[i][1]) END), "
        f"e -> e IS NOT NULL AND (e.x1 != e.x2 OR e.y1 != e.y2))"
    )


def vertices(geometry="geometry") -> Column:
    """All vertices of a polygon as ``array<array<double>>``."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return F.flatten(F.flatten(g))


def bbox(geometry="geometry") -> Column:
    """``struct<x0, y0, x1, y1>`` bounding box of a polygon (null for null geometry)."""
    v = vertices(geometry)
    xs = F.transform(v, lambda p: p[0])
    ys = F.transform(v, lambda p: p[1])
    return F.struct(F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"),
                    F.array_max(xs).alias("x1"), F.array_max(ys).alias("y1"))


def vertex_count(geometry="geometry") -> Column:
    """Number of vertices of a polygon (0 for null geometry)."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return F.coalesce(F.size(vertices(g)), F.lit(0))


def centroid_sums_sql(geometry: str) -> str:
    """Area-weighted centroid sums ``struct<a, mx, my>`` of a polygon, relative to its first vertex.

    Each ring's signed shoelace area and first moments are normalised so that
    shells add and holes subtract whatever the ring direction.  Coordinates
    are shifted to the first vertex to limit cancellation.
    """
    ox = f"{geometry}[0][0][0][0]"
    oy = f"{geometry}[0][0][0][1]"
    ring_sums = (
        "aggregate(sequence(0, greatest(size(cr) - 2, 0)), named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        "(rs, i) -> CASE WHEN size(cr) < 2 THEN rs ELSE named_struct("
        f"'a', rs.a + ((cr[i][0] - {ox}) * (cr[i + 1][1] - {oy}) - (cr[i + 1][0] - {ox}) * (cr[i][1] - {oy})), "
        f"'mx', rs.mx + ((cr[i][0] - {ox}) + (cr[i + 1][0] - {ox})) * "
        f"((cr[i][0] - {ox}) * (cr[i + 1][1] - {oy}) - (cr[i + 1][0] - {ox}) * (cr[i][1] - {oy})), "
        f"'my', rs.my + ((cr[i][1] - {oy}) + (cr[i + 1][1] - {oy})) * "
        f"((cr[i][0] - {ox}) * (cr[i + 1][1] - {oy}) - (cr[i + 1][0] - {ox}) * (cr[i][1] - {oy}))) END)"
    )
    closed = ("CASE WHEN size(r0) > 0 AND (r0[0][0] != r0[size(r0) - 1][0] OR r0[0][1] != r0[size(r0) - 1][1]) "
              "THEN concat(r0, array(r0[0])) ELSE r0 END")
    per_ring = (
        f"transform(cp, (r0, ri) -> aggregate(array({closed}), named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
        f"(cz, cr) -> aggregate(array({ring_sums}), cz, (cy, s) -> named_struct("
        f"'a', CASE WHEN ri = 0 THEN abs(s.a) ELSE -abs(s.a) END / 2, "
        f"'mx', CASE WHEN (ri = 0) = (s.a >= 0) THEN s.mx ELSE -s.mx END / 6, "
        f"'my', CASE WHEN (ri = 0) = (s.a >= 0) THEN s.my ELSE -s.my END / 6))))"
    )
    all_rings = f"flatten(transform({geometry}, cp -> {per_ring}))"
    return (f"aggregate({all_rings}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), "
            f"(ca, cb) -> named_struct('a', ca.a + cb.a, 'mx', ca.mx + cb.mx, 'my', ca.my + cb.my))")


def centroid(geometry="geometry") -> Column:
    """Planar area-weighted centroid ``struct<x, y>`` in degrees; null for null or zero-area geometry."""
    sums = F.expr(centroid_sums_sql(geometry))
    g = F.col(geometry)
    ox = g[0][0][0][0]
    oy = g[0][0][0][1]
    ok = g.isNotNull() & (F.size(vertices(geometry)) > 0) & (sums["a"] != 0)
    return F.when(ok, F.struct((ox + sums["mx"] / sums["a"]).alias("x"),
                               (oy + sums["my"] / sums["a"]).alias("y")))
