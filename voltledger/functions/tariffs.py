"""Tariff-family tests on the stored code, case-sensitive, first match wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED, INDEXED, FLAT, UNKNOWN = "fixed", "indexed", "flat", "unknown"
# Markers in tariff codes: fixed price, market index, flat monthly fee.
FIX_MARK, INDEX_MARK, FLAT_CODE = "FIX", "INDEX", "FLAT_RATE"
# The one code the legacy calculator discounts, and its factor.
PROMO_CODE, PROMO_FACTOR = "FIX_PROMO", "0.9"
# Spot-indexed volume discount: above this many kWh the amount is multiplied by the factor.
VOLUME_THRESHOLD, VOLUME_FACTOR = "500", "0.95"


def legacy_family(code: Column) -> Column:
    """Legacy rules: 'FIX' anywhere in the code is a fixed tariff."""
    return (
        F.when(code.contains(FIX_MARK), F.lit(FIXED))
        .when(code.contains(INDEX_MARK), F.lit(INDEXED))
        .when(code == FLAT_CODE, F.lit(FLAT))
        .otherwise(F.lit(UNKNOWN))
    )


def strategy_family(code: Column) -> Column:
    """Current rules: only a code starting with 'FIX' is a fixed tariff."""
    return (
        F.when(code.startswith(FIX_MARK), F.lit(FIXED))
        .when(code.contains(INDEX_MARK), F.lit(INDEXED))
        .when(code == FLAT_CODE, F.lit(FLAT))
        .otherwise(F.lit(UNKNOWN))
    )
