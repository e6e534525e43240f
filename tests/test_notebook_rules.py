"""Publishing and link rules on made-up cells whose right answers are written out."""

import base64
import json
import urllib.parse

from pyspark.sql import functions as F

from strata.plans import notebooks as nb

LINK = '<a data-res-kind="dash" data-res-id="{}">'


def test_each_link_is_rewritten_once(spark):
    text = "x" + LINK.format("a") + "$1" + LINK.format("b") + LINK.format("none") + LINK.format("")
    links = F.create_map(*[F.lit(x) for x in ("dash\u0001a", "b", "dash\u0001b", "c$\\")])
    rows = spark.createDataFrame([(0, text), (1, "no link"), (2, ""), (3, None)], "n int, t string")
    got = [r[0] for r in rows.orderBy("n").select(nb.rebind_text(F.col("t"), links)).collect()]
    want = "x" + LINK.format("b") + "$1" + LINK.format("c$\\") + LINK.format("none") + LINK.format("")
    assert got == [want, "no link", "", None]
    without = rows.where("n = 0").select(nb.rebind_text(F.col("t"), F.lit(None).cast("map<string,string>")))
    assert without.first()[0] == text


def page(notebook):
    payload = base64.b64encode(urllib.parse.quote(json.dumps(notebook)).encode()).decode()
    return f"<script>window.nbPayload = '{payload}'</script>"


def test_published_rows_and_pages_agree(spark):
    cells = lambda *commands: {"commands": [{"command": c} for c in commands]}
    notebooks = [
        (1, page(cells("@Drop-Cell", "one", "@drop-cell", "two", "three"))), (2, page(cells("@drop-cell"))), (3, page({"name": "no cells"})),
        (4, page({**cells("one"), "environmentMetadata": None})), (5, page({**cells("one"), "environmentMetadata": {"client": "3", "x": 1}})), (6, "no page"),
    ]
    table, extras = spark.createDataFrame(notebooks, "notebook_id long, html string"), ["e1", "e2", "e3"]
    commands = {1: ["one", *extras, "two", "three"], 2: extras, 3: extras, 4: ["one", *extras], 5: ["one", *extras]}
    want = sorted((n, i, c) for n, own in commands.items() for i, c in enumerate(own))
    read_back = nb.published_page_cells(table, extra_cells=extras)
    for rows in (nb.publish_cells(table, extra_cells=extras), read_back):
        assert sorted(map(tuple, rows.select("notebook_id", "cell_index", "command").collect())) == want
    assert dict(map(tuple, read_back.select("notebook_id", "client").collect())) == {1: "2", 2: "2", 3: "2", 4: "2", 5: "3"}
