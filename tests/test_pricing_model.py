"""The pricing engine against a plain-Python model of the three rule sets, on random rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from voltledger.plans import invoicing
from voltledger.sources.schemas import SCHEMAS

CODES = ["FIX_A", "FIX_PROMO", "XFIX", "INDEX_B", "A_INDEX_FIX", "FLAT_RATE", " FLAT_RATE", "TOU_3", "fix_a"]
CENT = Decimal("0.01")
LIMIT = Decimal("99999999.99")


def model(profile, code, price, fee, pct, kwh, country, avg):
    """The rules as plain arithmetic; returns an amount or a rejection reason."""
    if profile == "procedure":
        if kwh is None:
            return "NO_READINGS"
        if kwh < 0:
            return "NEGATIVE_CONSUMPTION"
    usage = Decimal(0) if kwh is None else kwh
    if price is None or fee is None:
        return "TARIFF_NOT_CONFIGURED"
    if profile == "procedure":
        net = usage * price + fee
    else:
        fixed = "FIX" in code if profile == "legacy" else code.startswith("FIX")
        if fixed:
            gross = usage * price + fee
            if profile == "legacy":
                net = gross * (Decimal("0.9") if code == "FIX_PROMO" else 1)
            else:
                net = gross * (1 - pct / 100 if pct is not None and pct > 0 else 1)
        elif "INDEX" in code:
            if avg is None:
                return "NO_SPOT_PRICE"
            net = (usage * avg + fee) * (Decimal("0.95") if usage > 500 else 1)
        elif code == "FLAT_RATE":
            net = fee
        else:
            return "UNKNOWN_TARIFF"
        net = net + net * (Decimal("0.23") if country == "PT" else Decimal("0.21"))
    total = net.quantize(CENT, rounding=ROUND_HALF_UP)
    return "AMOUNT_OVERFLOW" if abs(total) > LIMIT else total


money = st.decimals(min_value=0, max_value=100, places=2)
row = st.tuples(
    st.sampled_from(CODES),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=Decimal("0.999999"), places=6)),
    st.one_of(st.none(), money),
    st.sampled_from([None, Decimal("0"), Decimal("7.5"), Decimal("10"), Decimal("100"), Decimal("150")]),
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=999999, places=3)),
    st.sampled_from(["PT", "ES", "FR", None, "pt"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40),
       st.one_of(st.none(), st.decimals(min_value=0, max_value=Decimal("0.5"), places=6)))
def test_engine_matches_the_model(spark, rows, avg):
    tariffs, holders, contracts, readings, requests = [], [], [], [], []
    for n, (code, price, fee, pct, kwh, country) in enumerate(rows, start=1):
        tariffs.append((n, code, code, price, fee, "ES", True, pct))
        holders.append((n, f"NIF{n}", f"Holder {n}", None, country, None))
        contracts.append((n, n, n, f"CUPS{n}", dt.date(2024, 1, 1), None, "active", None, None, None, None, None))
        if kwh is not None:
            readings.append((n, n, dt.date(2026, 2, 14), kwh, "smart_meter", None))
        requests.append((n, n, "2026-02", None))
    def frame(name, data):
        return spark.createDataFrame(data, SCHEMAS[name])

    spot = spark.createDataFrame([("2026-02", avg)], "month string, avg_price decimal(10,6)")
    for profile in ("procedure", "legacy", "strategy"):
        got = {r.contract_id: r for r in invoicing.price_requests(
            frame("invoice_requests", requests), contracts=frame("contracts", contracts),
            holders=frame("holders", holders), tariffs=frame("tariffs", tariffs), invoices=frame("invoices", []),
            readings=frame("meter_readings", readings), spot_prices=spot,
            profile=invoicing.PROFILES[profile], periods=["2026-02"]).collect()}
        for n, (code, price, fee, pct, kwh, country) in enumerate(rows, start=1):
            expected = model(profile, code, price, fee, pct, kwh, country, avg)
            r = got[n]
            if isinstance(expected, str):
                assert r.reject_reason == expected, (profile, rows[n - 1], r)
            else:
                assert r.reject_reason is None and r.total_amount == expected, (profile, rows[n - 1], avg, r)
