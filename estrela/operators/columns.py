"""Column-name hygiene for tables read from files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estrela.functions import normalize_column_name


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn spaces into ``_``.

    Raises ``ValueError`` when two names become equal, rather than letting
    one column shadow another.
    """
    names = [normalize_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalize to {name!r}")
        seen[name] = original
    return df.toDF(*names)
