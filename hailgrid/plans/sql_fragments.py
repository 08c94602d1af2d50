"""Check SQL (DuckDB dialect) shared by the jobs' own tests.

The fragments restate the jobs' definitions in plain SQL over views named
after the input tables, with a brute-force containment test (every
candidate polygon edge against every point), independent of the grid index.
``check_sql(body, day)`` assembles the common ``WITH`` clauses; each
job module holds the final ``SELECT`` of its own checks.
"""

from __future__ import annotations

FILES_CTE = r"""
files AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
                 THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS report_day
  FROM report_files),
day_files AS (
  SELECT feed, report_day,
         arg_min(file_id, (landed_at, file_id)) AS first_file_id,
         min(landed_at) AS first_landed_at,
         arg_max(file_id, (landed_at, file_id)) AS latest_file_id,
         count(*) AS deliveries
  FROM files WHERE report_day IS NOT NULL GROUP BY feed, report_day)"""

REPORTS_CTE = r"""
reports AS (
  SELECT d.feed, d.report_day, r.*
  FROM hail_reports r JOIN day_files d ON r.file_id = d.first_file_id
  WHERE r.Lat IS NOT NULL AND r.Lon IS NOT NULL {day_filter})"""

KEPT_CTE = r"""
kept AS (
  SELECT t.* FROM (SELECT * FROM tracts QUALIFY row_number() OVER (PARTITION BY GEOID) = 1) t
  JOIN regions g ON t.STATEFP = g.statefp
  WHERE g.max_lon IS NULL OR TRY_CAST(trim(t.INTPTLON) AS DOUBLE) < g.max_lon),
rings AS (
  SELECT GEOID, STATEFP, unnest(flatten(geometry)) AS ring FROM kept WHERE geometry IS NOT NULL),
closed AS (
  SELECT GEOID, STATEFP,
         CASE WHEN ring[1] <> ring[len(ring)] THEN list_append(ring, ring[1]) ELSE ring END AS ring
  FROM rings WHERE len(ring) > 0),
edge_idx AS (
  SELECT GEOID, STATEFP, ring, unnest(generate_series(1, len(ring) - 1)) AS i FROM closed),
edges AS (
  SELECT GEOID, STATEFP, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM edge_idx WHERE ring[i] <> ring[i + 1]),
boxes AS (
  SELECT GEOID, STATEFP, min(least(x1, x2)) AS bx0, max(greatest(x1, x2)) AS bx1,
         min(least(y1, y2)) AS by0, max(greatest(y1, y2)) AS by1
  FROM edges GROUP BY GEOID, STATEFP)"""

WITHIN_CTE = r"""
points AS (SELECT DISTINCT Lon, Lat FROM reports),
candidates AS (
  SELECT p.Lon, p.Lat, b.GEOID, b.STATEFP FROM points p JOIN boxes b
  ON p.Lon BETWEEN b.bx0 AND b.bx1 AND p.Lat BETWEEN b.by0 AND b.by1),
probe AS (
  SELECT c.Lon, c.Lat, c.GEOID, c.STATEFP, e.x1, e.y1, e.x2, e.y2,
         (e.x2 - e.x1) * (c.Lat - e.y1) - (e.y2 - e.y1) * (c.Lon - e.x1) AS cr
  FROM candidates c JOIN edges e ON c.GEOID = e.GEOID),
status AS (
  SELECT Lon, Lat, GEOID, STATEFP,
         bool_or(cr = 0 AND Lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND Lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
         sum(CASE WHEN ((y1 > Lat) <> (y2 > Lat)) AND cr <> 0 AND ((cr > 0) = (y2 > y1))
                  THEN 1 ELSE 0 END) AS crossings
  FROM probe GROUP BY Lon, Lat, GEOID, STATEFP),
within AS (
  SELECT Lon, Lat, GEOID, STATEFP FROM status WHERE NOT on_edge AND crossings % 2 = 1),
located AS (
  SELECT r.*, w.GEOID, w.STATEFP FROM reports r JOIN within w ON r.Lon = w.Lon AND r.Lat = w.Lat)"""

OUTLINE_CTE = r"""
norm_edges AS (
  SELECT GEOID, STATEFP,
         CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x1 ELSE x2 END AS ex1,
         CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y1 ELSE y2 END AS ey1,
         CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x2 ELSE x1 END AS ex2,
         CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y2 ELSE y1 END AS ey2
  FROM edges),
outline_all AS (
  SELECT ex1, ey1, ex2, ey2 FROM norm_edges GROUP BY ALL HAVING count(*) = 1),
outline_state AS (
  SELECT STATEFP, ex1, ey1, ex2, ey2 FROM norm_edges GROUP BY ALL HAVING count(*) = 1),
on_outline_all AS (
  SELECT DISTINCT p.Lon, p.Lat FROM points p JOIN outline_all o
  ON p.Lon BETWEEN o.ex1 AND o.ex2 AND p.Lat BETWEEN least(o.ey1, o.ey2) AND greatest(o.ey1, o.ey2)
  WHERE (o.ex2 - o.ex1) * (p.Lat - o.ey1) - (o.ey2 - o.ey1) * (p.Lon - o.ex1) = 0),
on_outline_state AS (
  SELECT DISTINCT p.Lon, p.Lat, o.STATEFP FROM points p JOIN outline_state o
  ON p.Lon BETWEEN o.ex1 AND o.ex2 AND p.Lat BETWEEN least(o.ey1, o.ey2) AND greatest(o.ey1, o.ey2)
  WHERE (o.ex2 - o.ex1) * (p.Lat - o.ey1) - (o.ey2 - o.ey1) * (p.Lon - o.ex1) = 0),
covered_points AS (
  SELECT Lon, Lat FROM status
  GROUP BY Lon, Lat
  HAVING bool_or(NOT on_edge AND crossings % 2 = 1)
      OR (bool_or(on_edge) AND (Lon, Lat) NOT IN (SELECT (Lon, Lat) FROM on_outline_all))),
covered_state_points AS (
  SELECT Lon, Lat, STATEFP FROM status s
  GROUP BY Lon, Lat, STATEFP
  HAVING bool_or(NOT on_edge AND crossings % 2 = 1)
      OR (bool_or(on_edge) AND NOT EXISTS (
           SELECT 1 FROM on_outline_state o
           WHERE o.Lon = s.Lon AND o.Lat = s.Lat AND o.STATEFP = s.STATEFP)))"""

OWNERSHIP_CTE = r"""
own AS (
  SELECT tract_geoid,
         coalesce(households_with_1_vehicle, 0) + coalesce(households_with_2_vehicles, 0)
         + coalesce(households_with_3_vehicles, 0) + coalesce(households_with_4_vehicles, 0)
         + coalesce(households_with_5_vehicles, 0) + coalesce(households_with_6_vehicles, 0)
         + coalesce(households_with_7_vehicles, 0)
         + coalesce(households_with_8_or_more_vehicles, 0) AS hh
  FROM ownership),
enriched AS (
  SELECT k.GEOID, k.STATEFP, k.COUNTYFP, k.ALAND, CAST(coalesce(o.hh, 0) AS BIGINT) AS households_with_vehicles,
         k.ALAND / 1e6 AS land_area_km2
  FROM kept k LEFT JOIN own o ON o.tract_geoid = k.GEOID),
counts AS (
  SELECT GEOID, count(*) AS n FROM located GROUP BY GEOID),
combined AS (
  SELECT *, count(*) OVER (PARTITION BY GEOID) AS nrows FROM (
    SELECT *, CASE WHEN land_area_km2 = 0 AND households_with_vehicles > 0 THEN CAST('inf' AS DOUBLE)
                   WHEN land_area_km2 = 0 THEN NULL
                   ELSE households_with_vehicles / land_area_km2 END AS car_ownership_density
    FROM enriched) WHERE car_ownership_density IS NOT NULL),
combined_scores AS (
  SELECT c.GEOID, c.STATEFP, c.ALAND, c.households_with_vehicles, c.land_area_km2,
         c.car_ownership_density, CAST(coalesce(n.n, 0) * c.nrows AS BIGINT) AS hail_reports,
         CASE WHEN isnan(coalesce(n.n, 0) * c.nrows * c.car_ownership_density) THEN NULL
              ELSE coalesce(n.n, 0) * c.nrows * c.car_ownership_density END AS hail_risk_score
  FROM combined c LEFT JOIN counts n ON c.GEOID = n.GEOID),
finite_scores AS (
  SELECT * FROM combined_scores WHERE ALAND <> 0)"""


PER_STATE_CTE = r"""
per_state_rows AS (
  SELECT e.*, i.per_capita_income, i.median_income, i.total_population,
         count(*) OVER (PARTITION BY e.GEOID) AS nrows
  FROM enriched e LEFT JOIN income i ON i.tract_geoid = e.GEOID),
per_state_dens AS (
  SELECT *,
    CASE WHEN land_area_km2 = 0 AND households_with_vehicles > 0 THEN CAST('inf' AS DOUBLE)
         WHEN land_area_km2 = 0 THEN 0.0
         ELSE round_even(households_with_vehicles / land_area_km2 * 100, 0) / 100 END AS car_ownership_density,
    CASE WHEN total_population IS NULL THEN 0.0
         WHEN land_area_km2 = 0 AND total_population > 0 THEN CAST('inf' AS DOUBLE)
         WHEN land_area_km2 = 0 THEN 0.0
         ELSE round_even(total_population / land_area_km2 * 100, 0) / 100 END AS population_density
  FROM per_state_rows),
per_state_scores AS (
  SELECT d.GEOID, d.STATEFP, d.ALAND, d.households_with_vehicles, d.land_area_km2, d.car_ownership_density,
         d.per_capita_income, d.median_income, d.total_population, d.population_density,
         CAST(coalesce(n.n, 0) * d.nrows AS BIGINT) AS hail_reports,
         CASE WHEN isnan(coalesce(n.n, 0) * d.nrows * d.car_ownership_density) THEN NULL
              ELSE coalesce(n.n, 0) * d.nrows * d.car_ownership_density END AS hail_risk_score
  FROM per_state_dens d LEFT JOIN counts n ON n.GEOID = d.GEOID)"""


def check_sql(body: str, day: str | None = None, parts=("within",)) -> str:
    """Full DuckDB query: shared ``WITH`` clauses, optionally limited to one day, then ``body``."""
    day_filter = f"AND d.report_day = DATE '{day}'" if day else ""
    ctes = [FILES_CTE, REPORTS_CTE.format(day_filter=day_filter), KEPT_CTE]
    if {"within", "outline", "scores", "per_state"} & set(parts):
        ctes.append(WITHIN_CTE)
    if "outline" in parts:
        ctes.append(OUTLINE_CTE)
    if "scores" in parts or "per_state" in parts:
        ctes.append(OWNERSHIP_CTE)
    if "per_state" in parts:
        ctes.append(PER_STATE_CTE)
    if "centroids" in parts:
        ctes.append(CENTROID_CTE)
    return "WITH " + ",".join(ctes) + "\n" + body


_RENAMED = ("rings", "closed", "edge_idx", "edges", "boxes", "candidates", "probe", "status", "within",
            "located", "norm_edges", "outline_all", "outline_state", "on_outline_all", "on_outline_state",
            "covered_points", "covered_state_points")


def combined_coverage_ctes() -> str:
    """``WITH`` clauses for coverage by the combined variant's tracts (prefixed ``c_``).

    The combined variant keeps a tract when some row has a defined density:
    land area above zero, or a non-zero household count.  The containment
    and outline clauses are the shared ones, renamed onto that tract set.
    """
    import re
    within = WITHIN_CTE.replace("points AS (SELECT DISTINCT Lon, Lat FROM reports),", "", 1)
    text = "rings AS" + ",".join([KEPT_CTE.split("rings AS", 1)[1], within, OUTLINE_CTE])
    for name in sorted(_RENAMED, key=len, reverse=True):
        text = re.sub(rf"\b{name}\b", f"c_{name}", text)
    text = text.replace("FROM kept WHERE geometry IS NOT NULL", "FROM c_kept WHERE geometry IS NOT NULL")
    head = """
c_kept AS (
  SELECT k.* FROM kept k
  WHERE k.ALAND <> 0 OR EXISTS (SELECT 1 FROM own o WHERE o.tract_geoid = k.GEOID AND o.hh <> 0)),
"""
    return head + text


CENTROID_CTE = r"""
cparts AS (SELECT GEOID, STATEFP, geometry, generate_subscripts(geometry, 1) AS pi FROM kept WHERE geometry IS NOT NULL),
crings AS (SELECT GEOID, STATEFP, geometry, pi, generate_subscripts(geometry[pi], 1) AS ri FROM cparts),
cring AS (
  SELECT GEOID, STATEFP, geometry[1][1][1][1] AS ox, geometry[1][1][1][2] AS oy, pi, ri,
         CASE WHEN r[1] <> r[len(r)] THEN list_append(r, r[1]) ELSE r END AS r
  FROM (SELECT *, geometry[pi][ri] AS r FROM crings) WHERE len(r) > 0),
cseg AS (
  SELECT GEOID, STATEFP, ox, oy, pi, ri, r[i][1] - ox AS x1, r[i][2] - oy AS y1, r[i + 1][1] - ox AS x2,
         r[i + 1][2] - oy AS y2
  FROM (SELECT *, unnest(generate_series(1, len(r) - 1)) AS i FROM cring)),
csum AS (
  SELECT GEOID, STATEFP, ox, oy, pi, ri, sum(x1 * y2 - x2 * y1) AS a2,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) AS mx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) AS my
  FROM cseg GROUP BY ALL),
cnorm AS (
  SELECT GEOID, STATEFP, ox, oy,
         CASE WHEN ri = 1 THEN abs(a2) ELSE -abs(a2) END / 2 AS a,
         CASE WHEN (ri = 1) = (a2 >= 0) THEN mx ELSE -mx END / 6 AS mx,
         CASE WHEN (ri = 1) = (a2 >= 0) THEN my ELSE -my END / 6 AS my
  FROM csum),
centroids AS (
  SELECT GEOID, STATEFP, ox + sum(mx) / sum(a) AS cx, oy + sum(my) / sum(a) AS cy
  FROM cnorm GROUP BY GEOID, STATEFP, ox, oy HAVING sum(a) <> 0)"""
