"""Phone masking for tables that leave the trusted zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.functions.text import mask_phone


def mask_phones(df: DataFrame, col: str = "nomor_telepon") -> DataFrame:
    """Replace the phone column by its masked form; every other column is unchanged.

    Names are not masked, so the result still holds personal data.
    """
    return df.withColumn(col, mask_phone(col))
