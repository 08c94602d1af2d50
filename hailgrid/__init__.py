"""hailgrid: hail exposure analytics on Apache Spark.

Storm reports are matched to census tract polygons with a distributed
point-in-polygon join, and every tract is scored by its report count and the
density of vehicle-owning households living in it.  Everything is expressed
with the DataFrame and Structured Streaming APIs so that the same code runs on
a laptop and on a large cluster.

Layout:

* ``sources``   -- table readers with explicit schemas, report deliveries,
  CSV / GeoJSON readers and writers, the daily snapshot archive.
* ``functions`` -- ``Column`` builders: codes, densities, rounding, colours,
  and the exact geometric predicates used by the spatial join.
* ``operators`` -- reusable DataFrame operators: kept tracts, the grid
  spatial index, point location, coverage, outlines, scoring, classes.
* ``plans``     -- end-to-end jobs, one function per question answered.
* ``streaming`` -- incremental versions of the daily jobs.
"""

__version__ = "0.1.0"
