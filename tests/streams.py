"""Landing folders for stream tests: a table split into files by seq range, added over time."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb


def new_landing(src_dir: str, static: tuple[str, ...] = ()) -> str:
    """A fresh data folder; ``static`` tables are copied as single files."""
    root = tempfile.mkdtemp(prefix="landing-")
    for t in static:
        shutil.copy(os.path.join(src_dir, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    return root


def boundaries(src_dir: str, tables: tuple[str, ...], k: int) -> list[int]:
    """k - 1 seq cut points splitting the union of the tables' seq into k ranges."""
    con = duckdb.connect()
    union = " union all ".join(f"select seq from read_parquet('{src_dir}/{t}.parquet')" for t in tables)
    qs = ", ".join(f"quantile_disc(seq, {i / k})" for i in range(1, k))
    return list(con.execute(f"select {qs} from ({union})").fetchone())


def land_part(src_dir: str, root: str, table: str, part: int, where: str) -> None:
    """Write rows of ``table`` matching ``where`` as file ``part`` of the landed table folder."""
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    con.execute(
        f"copy (select * from read_parquet('{src_dir}/{table}.parquet') where {where}) to '{folder}/part-{part:03d}.parquet' (format parquet)"
    )


def land_ranges(src_dir: str, root: str, tables: tuple[str, ...], cuts: list[int], parts: range) -> None:
    """Land the seq ranges ``parts`` (0-based, between the cut points) of each table."""
    edges = [None, *cuts, None]
    for t in tables:
        for i in parts:
            lo, hi = edges[i], edges[i + 1]
            cond = " and ".join(c for c in (f"seq > {lo}" if lo is not None else "", f"seq <= {hi}" if hi is not None else "") if c) or "true"
            land_part(src_dir, root, t, i, cond)
