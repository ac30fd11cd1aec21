"""Column selection and renaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the listed columns in the mapping's order under their new names.

    Every other column is dropped.  An unknown source column raises, so a
    projection can never silently name a field its input lacks.
    """
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise ValueError(f"columns not in input: {missing}; input has {df.columns}")
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def lower_case_mapping(columns: list[str]) -> dict[str, str]:
    return {c: c.lower() for c in columns}


def rename_conflicts(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns before a join so names do not clash; absent ones are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
