import datetime as dt
from decimal import Decimal

import pytest
from quarry.plans import returns as R, returns_sql as S

T0 = dt.datetime(2026, 1, 1, 8)
LOAD = dt.datetime(2026, 1, 4, 6, tzinfo=dt.timezone.utc)


def scan(pallet, item, site, comment, arrived, weight, status="Arrived", loaded=LOAD, dispatch=T0):
    return (pallet, site, "FC", status, dispatch, arrived, comment, item, "Overstock", "A", "A",
            None, weight, "Outlet Store", loaded)


def test_staging_example(spark):
    arrived = dt.datetime(2026, 1, 3, 10, 30)
    df = spark.createDataFrame([
        scan("C1", "I1", "  North ", " ALL_GOOD", arrived, 1.25),
        scan("C1", "I1", "  North ", " ALL_GOOD", arrived, 1.25),
        scan("C1", "I2", "  North ", " ALL_GOOD", arrived, -0.5),
        scan("C2", "I3", "Süd", "   ", dt.datetime(2025, 12, 31, 8), 2.0),
        scan("C3", "I3", "West", None, T0, None),
    ], R.SCANS_SCHEMA)
    stg = {(r["load_carrier_id"], r["item_id"]): r for r in R.stg_inbound_packages(df).collect()}
    assert len(stg) == 4
    c1 = stg[("C1", "I1")]
    assert (c1["site"], c1["comments"], c1["transit_seconds"]) == ("North", "all_good", 181800)
    assert stg[("C1", "I2")]["weight_kg"] == 0.5
    c2 = stg[("C2", "I3")]
    assert c2["comments"] is None and c2["inbound_date"] is None and c2["transit_seconds"] is None
    assert stg[("C3", "I3")]["transit_seconds"] == 0
    dim = {r["load_carrier_id"]: (r["total_items"], r["total_weight_kg"])
           for r in R.dim_load_carriers(R.stg_inbound_packages(df)).collect()}
    assert dim == {"C1": (2, Decimal("1.75")), "C2": (1, Decimal("2.00")), "C3": (1, None)}
