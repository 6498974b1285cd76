import uuid
from collections import Counter

import pytest

from rostersnap.plans.history import exact_quantiles
from rostersnap.plans.records import party_master
from rostersnap.sources.guard import Decision, publish_if_whole
from rostersnap.sources.tables import SchemaDriftError
from rostersnap.sources.versions import VersionedTable


def shown(table):
    return table.spark.table(table.name).first()["n"]


def test_name_shows_whole_versions_only(spark, monkeypatch):
    table = VersionedTable(spark, f"roster_{uuid.uuid4().hex}", keep=2)
    assert table.versions() == []
    first = table.publish(spark.range(1).selectExpr("1 AS n"), "it's \\ one")
    assert shown(table) == 1 and table.versions() == [first] and first.source == "it's \\ one"

    with pytest.raises(SchemaDriftError):
        table.publish(spark.range(1).selectExpr("'x' AS n"))
    assert shown(table) == 1 and table.versions() == [first]

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_show", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.publish(spark.range(1).selectExpr("2 AS n"))
    assert shown(table) == 1

    second, third = (table.publish(spark.range(1).selectExpr(f"{n} AS n")) for n in (3, 4))
    assert shown(table) == 4 and table.versions() == [second, third]
    assert not spark.catalog.tableExists(first.table)

    later = VersionedTable(spark, table.name, keep=1)
    later.publish(spark.range(1).selectExpr("5 AS n"))
    assert shown(later) == 5 and later.retired == [second.table, third.table] and spark.catalog.tableExists(second.table)


def test_a_foreign_table_is_never_replaced(spark):
    name = f"own_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="isn't a versioned table"):
        VersionedTable(spark, name).publish(spark.range(1))
    assert spark.table(name).count() == 3


def test_quantiles_match_sorted_lists(spark):
    values = {"a": [5] * 900 + [-3, 9, 12], None: [4, 1, 2, 3]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "g string, v long")
    shares = {"lowest": 0.0, "quarter": 0.25, "half": 0.5, "top": 1.0}
    found = {r["g"]: tuple(r)[1:] for r in exact_quantiles(rows, "g", "v", shares).collect()}
    expected = {k: (len(v), *[sorted(v)[max(-int(-len(v) * s // 1), 1) - 1] for s in shares.values()]) for k, v in values.items()}
    assert found == expected


def test_parties_share_no_number_and_are_the_same_in_every_run(spark, odd_tables):
    parties = party_master(spark, odd_tables).collect()
    numbers = [n for p in parties for n in p["npis"]]
    assert len(numbers) == len(set(numbers)) > 0 and not {"", "0000000000"} & set(numbers)
    assert all(p[c] == sorted(set(p[c])) for p in parties for c in ("npis", "last_names", "business_names"))
    assert Counter(map(str, parties)) == Counter(map(str, party_master(spark, odd_tables).collect()))


def test_truncated_deliveries_are_refused(spark):
    table = VersionedTable(spark, f"guarded_{uuid.uuid4().hex}")
    rows = lambda *numbers: spark.createDataFrame([(n,) for n in numbers], "npi string")
    whole = [str(n) for n in range(10)]
    assert publish_if_whole(table, rows(), "empty", "npi") == Decision(None, None, None, False) and table.versions() == []
    assert publish_if_whole(table, rows(*whole, "", "", None), "first", "npi").accepted
    assert publish_if_whole(table, rows(*whole[2:], "new"), "cut", "npi") == Decision("first", 10, 2, False)
    assert publish_if_whole(table, rows(), "empty", "npi") == Decision("first", 10, 10, False)
    assert spark.table(table.name).count() == 13
    assert publish_if_whole(table, rows(*whole[1:]), "second", "npi") == Decision("first", 10, 1, True)
    assert spark.table(table.name).count() == 9
