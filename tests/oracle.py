"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["rideshare_trips", "taxi_zones", "trip_adjustments", "trip_arrivals", "trip_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp) or type(v).__name__ in ("datetime", "date", "Timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        text = str(ts)
        return text[:10] if text.endswith("00:00:00") else text[:19]
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    a, b = (got, want) if ordered else (sorted(got, key=_key), sorted(want, key=_key))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{ra} != {rb}"
            else:
                assert x == y, f"{ra} != {rb}"


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    got = rows(df.toPandas())
    want = rows(duck(tables_dir).execute(sql).df())
    assert_same_rows(got, want, ordered=ordered)
