"""Monthly market prices from stored spot-price responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltledger.functions.json import number_field, with_parsed

SPOT_PRICE_TYPE = "decimal(10,6)"


def parse_spot_prices(spot_quotes: DataFrame) -> DataFrame:
    """(month, avg_price): the top-level JSON number ``avg_price`` of each month's answer.

    HTML, bad JSON, a missing key or a non-number give a null price. A month stored
    more than once keeps its most recently fetched answer.
    """
    priced = with_parsed(spot_quotes, "body", "_doc").select(
        "month", "fetched_at", number_field(F.col("_doc"), "avg_price", SPOT_PRICE_TYPE).alias("avg_price")
    )
    return priced.groupBy("month").agg(
        F.max_by(F.struct("avg_price"), "fetched_at")["avg_price"].alias("avg_price")
    )
