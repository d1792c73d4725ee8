"""Extracted CSV folders through Spark's CSV source: text kept, headers enforced, names normalized."""

from __future__ import annotations

import os
import tempfile

import pytest

from estrela.operators.columns import normalize_column_names

COLUMNS = ["id", "municipio", "km"]


def _write(folder: str, name: str, text: str, newline: str = "\n") -> None:
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.replace("\n", newline).encode("latin-1"))


def test_normalize_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_column_names(df)
