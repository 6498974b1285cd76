"""Roster screening, exposure and alerts against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import edits
from rostersnap.operators.matching import LISTED, folded, members_with_keys
from rostersnap.plans import roster
from rostersnap.sources.workspace import new_work_dir
from rostersnap.streaming import alerts

DAY = dt.timedelta(days=1)


def real_date(text):
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:])) if len(text) == 8 and text.isascii() and text.isdigit() else None
    except ValueError:
        return None


def basis(member, party):
    """The first test that holds between a roster row and a listed row, both as dictionaries."""
    names = {k: folded(member[k]) for k in ("last_name", "first_name", "business_name")}
    last, first, business = (party[f"_{k}"] for k in ("LASTNAME", "FIRSTNAME", "BUSNAME"))
    born = party["_born"] is not None and party["_born"] == member["birth_date"]
    if member["npi"] not in (None, "", "0000000000") and member["npi"] == party["NPI"]:
        return "npi"
    if born and last and (last, first) == (names["last_name"], names["first_name"]):
        return "name"
    if business and business == names["business_name"] and party["ZIP"][:5] and party["ZIP"][:5] == (member["zip"] or "")[:5]:
        return "business"
    a, b = names["last_name"] + names["first_name"], last + first
    return "spelling" if born and a and b and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2 else None


def stored(spark, folder):
    """Snapshot files as ``{(date, name): set of raw rows}`` and the roster's rows."""
    files, rows = defaultdict(set), spark.read.parquet(f"{folder}/exclusion_rows.parquet").filter("snapshot_file like 'excl%'")
    for row in rows.select("snapshot_file", *LISTED).collect():
        name = row["snapshot_file"]
        files[real_date(name[-12:-4]), name].add(tuple(v or "" for v in row[1:]))
    known = {}
    for party in {p for parties in files.values() for p in parties}:
        known[party] = dict(zip(LISTED, party, strict=True))
        known[party] |= {f"_{k}": folded(known[party][k]) for k in ("LASTNAME", "FIRSTNAME", "BUSNAME")} | {"_born": real_date(known[party]["DOB"])}
    members = [r.asDict() for r in spark.read.parquet(f"{folder}/outside_roster.parquet").collect()]
    return sorted(files.items()), known, members


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return folder, *stored(spark, folder)


@pytest.fixture(scope="module")
def strong(world):
    """Members with the same number or name and birth date as each listed row."""
    _, _, known, members = world
    by_number, by_name = defaultdict(list), defaultdict(list)
    for party, p in known.items():
        by_number[p["NPI"]].append(party)
        by_name[p["_LASTNAME"], p["_FIRSTNAME"], p["_born"]].append(party)
    found = defaultdict(set)
    for m in members:
        near = by_number[m["npi"]] + by_name[folded(m["last_name"]), folded(m["first_name"]), m["birth_date"]]
        found[m["member_id"]] |= {p for p in near if basis(m, known[p]) in ("npi", "name")}
    return found


def test_screening_finds_every_hit(spark, world):
    folder, files, known, members = world
    expected = {(m["member_id"], *p): b for m in members for p in files[-1][1] if (b := basis(m, known[p]))}
    found = roster.roster_screening(spark, folder).collect()
    assert {tuple(r)[:-1]: r["basis"] for r in found} == expected and len(found) == len(expected)
    assert set(expected.values()) >= {"npi", "name", "spelling"}


def test_exposure_counts_each_day_once(spark, world, strong):
    folder, files, _, members = world
    last_seen = defaultdict(dict)
    for i, (_, parties) in enumerate(files):
        for member, matched in strong.items():
            for party in matched & parties:
                if since := real_date(party[-1]):
                    last_seen[member][since] = i
    today, expected = files[-1][0][0], {}
    for m in members:
        days = set()
        for since, i in last_seen[m["member_id"]].items():
            until = files[i + 1][0][0] - DAY if i + 1 < len(files) else today
            first, last = max(since, m["start_date"]), min(until, m["end_date"] or today, today)
            days.update(first + DAY * n for n in range((last - first).days + 1))
        if days:
            expected[m["member_id"]] = (min(days), max(days), len(days))
    assert {r[0]: tuple(r)[1:] for r in roster.roster_exposure(spark, folder).collect()} == expected and expected


def test_payments_to_excluded_members(spark, world, strong):
    folder, files, _, _ = world
    days = [dt.date(2012, 1, 1) + DAY * 97 * n for n in range(50)] + [day for (day, _), _ in files] + [None]
    # Made-up payments: every member is paid on each of these days.
    paid = spark.createDataFrame([(i, day) for i, day in enumerate(days)], "payment long, paid_on date")
    members = spark.read.parquet(f"{folder}/outside_roster.parquet").select("member_id")
    expected = {}
    for member, matched in strong.items():
        until = {}
        for i, ((day, _), parties) in enumerate(files):
            for party in matched & parties:
                if since := real_date(party[-1]):
                    until[since] = files[i + 1][0][0] - DAY if i + 1 < len(files) else day
        for i, day in enumerate(days[:-1]):
            if covering := [since for since, last in until.items() if since <= day <= last]:
                in_force = [parties for (listed, _), parties in files if listed <= day]
                expected[i, member] = (day, min(covering), bool(matched & in_force[-1]) if in_force else None)
    found = roster.excluded_payments(spark, folder, paid.join(members, how="cross")).collect()
    assert {(r["payment"], r["member_id"]): (r["paid_on"], r["excluded_since"], r["listed_then"]) for r in found} == expected
    assert len(found) == len(expected) and {v[2] for v in expected.values()} == {True, False, None}


def test_overlaps_gaps_and_open_ends(spark):
    d = lambda n: dt.date(2024, 1, n)
    exclusions = [(1, d(1), d(10)), (1, d(2), d(4)), (1, d(8), d(12)), (1, d(20), d(25)), (2, d(5), d(4)), (3, d(1), d(3))]
    members = [(1, d(3), d(21)), (2, d(1), d(30)), (3, d(4), d(9))]
    found = roster.exposed_periods(
        spark.createDataFrame(exclusions, "member_id long, since date, until date"),
        spark.createDataFrame(members, "member_id long, start_date date, end_date date"),
    )
    assert [tuple(r) for r in found.collect()] == [(1, d(3), d(21), 12)]


@pytest.mark.parametrize("runs", [1, 4])
def test_alerts_do_not_depend_on_the_runs(spark, world, strong, runs, monkeypatch):
    folder, files, _, _ = world
    work = new_work_dir(spark, "arrivals")
    rows = spark.read.parquet(f"{folder}/exclusion_rows.parquet")
    members = members_with_keys(spark.read.parquet(f"{folder}/outside_roster.parquet"))
    size = -(-len(files) // runs)
    for i in range(0, len(files), size):
        rows.filter(F.col("snapshot_file").isin([name for (_, name), _ in files[i : i + size]])).coalesce(1).write.mode("append").parquet(f"{work}/landed")
        stream = lambda: spark.readStream.schema(rows.schema).parquet(f"{work}/landed")
        if i == size:
            # A made-up crash: the alerts are written, but the stream never records the batch.
            with monkeypatch.context() as patch:
                patch.setattr(alerts, "written", lambda batch_id: 1 / 0)
                with pytest.raises(Exception, match="division"):
                    alerts.start_alerts(stream(), members, f"{work}/alerts", f"{work}/progress").awaitTermination()
        alerts.start_alerts(stream(), members, f"{work}/alerts", f"{work}/progress").awaitTermination()
    expected = {}
    for (day, name), parties in files:
        for member, matched in strong.items():
            for party in matched & parties:
                expected.setdefault((member, *party[-2:]), (name, day))
    found = alerts.read_alerts(spark, f"{work}/alerts").collect()
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in found} == expected and len(found) == len(expected)
