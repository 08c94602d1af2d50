"""Writes small boundary file sets (shapefile + dBASE + projection + encoding) for tests.

Follows the published ESRI shapefile layout: a 100-byte header, then
big-endian record headers with little-endian polygon content; shells are
written clockwise and holes counter-clockwise.
"""

from __future__ import annotations

import os
import struct

NAD83_PRJ = ('GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",'
             '6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')


def _area(ring):
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1] for i in range(len(ring) - 1)) / 2.0


def _oriented(ring, clockwise: bool):
    ring = [list(map(float, v)) for v in ring]
    if ring and ring[0] != ring[-1]:
        ring.append(list(ring[0]))
    return ring[::-1] if (_area(ring) < 0) != clockwise else ring


def _polygon_content(parts) -> bytes:
    rings = []
    for part in parts:
        for k, ring in enumerate(part):
            rings.append(_oriented(ring, clockwise=(k == 0)))
    points = [v for r in rings for v in r]
    xs, ys = [p[0] for p in points], [p[1] for p in points]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(points))
    body += struct.pack(f"<{len(starts)}i", *starts)
    body += struct.pack(f"<{2 * len(points)}d", *[c for p in points for c in p])
    return body


def write_set(folder: str, stem: str, fields: list[tuple[str, str]], rows: list[dict], shapes: list,
              deleted: frozenset = frozenset(), encoding: str = "utf-8", prj: str = NAD83_PRJ) -> None:
    """Write ``<stem>.shp/.dbf/.prj/.cpg``; ``fields`` are ``(name, 'C' | 'N')``; ``shapes`` parts or None."""
    os.makedirs(folder, exist_ok=True)
    records = []
    for i, parts in enumerate(shapes):
        content = struct.pack("<i", 0) if parts is None else _polygon_content(parts)
        records.append(struct.pack(">2i", i + 1, len(content) // 2) + content)
    pts = [v for parts in shapes if parts for part in parts for ring in part for v in ring]
    box = (min(p[0] for p in pts), min(p[1] for p in pts), max(p[0] for p in pts), max(p[1] for p in pts)) \
        if pts else (0.0, 0.0, 0.0, 0.0)
    body = b"".join(records)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2)
    header += struct.pack("<2i8d", 1000, 5, *box, 0.0, 0.0, 0.0, 0.0)
    with open(os.path.join(folder, stem + ".shp"), "wb") as f:
        f.write(header + body)

    encoded = [{k: ("" if r.get(k) is None else str(r[k])).encode(encoding) for k, _ in fields} for r in rows]
    lengths = [max([1] + [len(e[k]) for e in encoded]) for k, _ in fields]
    rec_len = 1 + sum(lengths)
    head_len = 32 + 32 * len(fields) + 1
    dbf = struct.pack("<4BIHH20x", 3, 126, 1, 1, len(rows), head_len, rec_len)
    for (name, ftype), length in zip(fields, lengths):
        dbf += name.encode("ascii").ljust(11, b"\x00") + ftype.encode("ascii") + b"\x00" * 4 \
            + bytes([length, 0]) + b"\x00" * 14
    dbf += b"\x0d"
    for i, e in enumerate(encoded):
        dbf += b"*" if i in deleted else b" "
        for (name, ftype), length in zip(fields, lengths):
            dbf += e[name].rjust(length) if ftype == "N" else e[name].ljust(length)
    dbf += b"\x1a"
    with open(os.path.join(folder, stem + ".dbf"), "wb") as f:
        f.write(dbf)
    with open(os.path.join(folder, stem + ".prj"), "w") as f:
        f.write(prj)
    with open(os.path.join(folder, stem + ".cpg"), "w") as f:
        f.write(encoding.upper())
