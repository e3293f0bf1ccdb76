"""Shared fixtures: one local Spark session and the folder of generated test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os

import pandas as pd
import pytest

from tessera.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no folder of odd tables next to the scale folders")


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order with comparable cell types."""
    df = df.copy()
    for c in df.columns:
        kind = df[c].dtype.kind
        if kind == "O" and any(isinstance(v, datetime.date) for v in df[c].dropna().head(5)):
            df[c] = pd.to_datetime(df[c])
            kind = "M"
        if kind == "f":
            df[c] = df[c].round(6)
        elif kind == "M":
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif kind in "iub":
            df[c] = df[c].astype("float64")
        else:
            df[c] = df[c].astype(object).where(df[c].notna(), None).map(lambda v: None if v is None else str(v))
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Order-insensitive equality of two frames, doubles to a relative 1e-6."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    assert len(got) == len(want), (len(got), len(want))
    a, b = normalise(got), normalise(want)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) and math.isnan(y):
                    continue
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=2e-6), (c, i, x, y)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)), (c, i, x, y)
