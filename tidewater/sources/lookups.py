"""The three lookup tables as literal rows, for a fresh deployment or a test.

Codes, names and durations are the pipeline's published lookup values; the
descriptions are this library's own wording.  Jobs normally read the lookup
tables from the data folder (``tidewater.sources.tables.read_lookups``); these
literals seed such a folder with ``plans.publish.publish_lookups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas

# Traveller segments: code, segment name, description.
TRAVELLER_SEGMENTS = [
    ("IDW1", "Keluarga", "Parents travelling with their children"),
    ("IDW2", "Grup Pelajar", "School pupils travelling as a group"),
    ("IDW3", "Corporate Group", "Colleagues on a company outing"),
    ("IDW4", "Community Group", "Members of a club or community"),
    ("IDW5", "Solo Traveler", "A guest travelling alone"),
]

# Activities: code, activity name, description, duration.
ACTIVITIES = [
    ("IDA1", "Snorkeling", "Swimming over the reef with mask and snorkel", "2 Jam"),
    ("IDA2", "Camping", "A night in tents near the beach", "12 Jam"),
    ("IDA3", "Bersepeda", "Cycling around the island's villages", "3 Jam"),
    ("IDA4", "BBQ", "An evening barbecue by the sea", "6 Jam"),
    ("IDA5", "Tur Mangrove", "A guided walk through the mangrove forest", "1 Jam"),
]

# Payment types: code, payment name, description.
PAYMENT_TYPES = [
    ("IDP1", "Transfer Bank", "Paid by bank transfer before the trip"),
    ("IDP2", "E-Wallet", "Paid with a mobile wallet"),
    ("IDP3", "Tunai", "Paid in cash on arrival"),
]


def dimension_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The three lookup tables, keyed by their table names."""
    return {
        schemas.PROFILES_TABLE: spark.createDataFrame(TRAVELLER_SEGMENTS, schemas.PROFILES),
        schemas.CATALOGUE_TABLE: spark.createDataFrame(ACTIVITIES, schemas.CATALOGUE),
        schemas.PAYMENTS_TABLE: spark.createDataFrame(PAYMENT_TYPES, schemas.PAYMENTS),
    }
