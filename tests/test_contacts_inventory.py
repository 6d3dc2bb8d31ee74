import re

from quarry.plans import contacts, inventory_sql as S
from quarry.sources import scan_table


def test_active_contacts_against_plain_python(spark, small):
    raw = scan_table(spark, small, "contact_records").collect()
    expected = sorted(
        (r["user_id"], r["name"].strip().title(), None if r["email"] is None else
         r["email"].strip().lower(), r["status"])
        for r in raw if r["status"] == "active")
    got = sorted(tuple(r) for r in contacts.active_contacts_query(spark, small).collect())
    assert got == expected
