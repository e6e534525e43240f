"""The sales star schema and persons merged from contacts."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from helpers import assert_same, duck

from strata.operators.components import connected_components
from strata.plans import warehouse


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_purchases_point_at_the_version_of_their_time(spark, request, tables):
    folder, schema = request.getfixturevalue(tables), f"sales_{uuid.uuid4().hex[:8]}"
    assert_same(warehouse.sales_star_schema(spark, folder, schema), duck(folder, warehouse.SALES_STAR_SCHEMA_SQL))
    keys = sorted(r[0] for r in spark.table(f"{schema}.dim_customer").select("customer_key").collect())
    assert keys == list(range(len(keys)))
    assert all(c.description for t in ("dim_customer", "fact_purchase") for c in spark.catalog.listColumns(f"{schema}.{t}"))


def smallest_linked(links):
    """Each node's smallest reachable node, by walking all links."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2000 + i, 2500) for i in range(300)]
    links = chain + star + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(7, 7)]
    got = connected_components(spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long"), "a", "b")
    assert {r["node"]: r["component"] for r in got.collect()} == {n: c for n, c in smallest_linked(links).items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_persons_hold_all_that_their_contacts_did(spark, request, tables):
    folder = request.getfixturevalue(tables)
    read = lambda name: pd.read_parquet(f"{folder}/{name}.parquet")
    emails, everyone, spent, bought, listed = defaultdict(set), set(), defaultdict(Decimal), defaultdict(int), set()
    for name in ("contacts", "contact_updates"):
        for r in read(name).itertuples():
            everyone.add(int(r.contact_id))
            if isinstance(r.email, str) and r.email.strip(" \t\n\v\f\r"):
                emails[r.email.strip(" \t\n\v\f\r").lower()].add(int(r.contact_id))
    amounts = duck(folder, """
        SELECT contact_id, CASE WHEN upper(trim(currency)) = 'USD' AND regexp_matches(replace(trim(amount), ',', ''), '^-?[0-9]+(\\.[0-9]+)?$')
                                THEN CAST(CAST(replace(trim(amount), ',', '') AS DECIMAL(20, 2)) AS VARCHAR) ELSE '0' END AS usd
        FROM purchases WHERE contact_id IS NOT NULL""")
    for contact, usd in zip(amounts["contact_id"], amounts["usd"]):
        everyone.add(int(contact))
        bought[int(contact)] += 1
        spent[int(contact)] += Decimal(usd)
    for contact, kind in read("campaign_events")[["contact_id", "event_type"]].dropna(subset=["contact_id"]).itertuples(index=False):
        everyone.add(int(contact))
        if isinstance(kind, str) and kind.strip(" ").lower() in ("optout", "spam"):
            listed.add(int(contact))
    person = smallest_linked([(c, min(own)) for own in emails.values() for c in own] + [(c, c) for c in everyone])
    groups = defaultdict(list)
    for contact in sorted(everyone):
        groups[person[contact]].append(contact)
    want = {
        p: (own, sorted({e for e, c in emails.items() if c & set(own)}), sum(bought[c] for c in own), sum(spent[c] for c in own), any(c in listed for c in own))
        for p, own in groups.items()
    }
    assert {r[0]: tuple(r)[1:] for r in warehouse.customer_360(spark, folder).collect()} == want
