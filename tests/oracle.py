"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "reservasi_wisata", "aktivitas_wisata", "ulasan_preferensi", "master_profil_wisatawan",
    "master_aktivitas_wisata", "master_jenis_pembayaran", "reservasi_wisata_db",
    "aktivitas_wisata_db", "ulasan_preferensi_db", "reservasi_wisata_loads",
    "aktivitas_wisata_loads", "ulasan_preferensi_loads", "load_quarantine",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, float, str, dt.date)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, base_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
