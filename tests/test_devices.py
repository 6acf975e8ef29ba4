"""Visits, click attribution, people and app sets against SQL and brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from adlens.operators.affinity import frequent_sets
from adlens.operators.people import people
from adlens.operators.visits import latest_before, visits
from adlens.plans import devices, reports
from adlens.streaming import bursts
from tests.oracle import assert_same, duckdb_over

CASES = [(devices.device_sessions, devices.DEVICE_VISITS_SQL), (devices.click_attribution, devices.CREDITED_CLICKS_SQL),
         (reports.kpi_cube, reports.FUNNEL_KPI_CUBE_SQL), (bursts.invalid_traffic_stream, bursts.CLICK_BURSTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_its_statement(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)


def test_times_are_read_strictly(spark):
    written = ["2026-03-01 23:59:59", "2026/03/01 00:00:00", "2026-03/01 00:00:00", "2026-02-30 00:00:00", "2026-3-01 00:00:00",
               "2026-03-01 24:00:00", "2026-03-01 00:00:60", "2026-03-01 00:00:00 ", "2026-03-01 00:00:00\n", "2026-03-01", "", None,
               "1969-12-31 23:59:58"]
    rows = spark.createDataFrame([(w,) for w in written], "t string")
    got = [r[0] for r in rows.select(devices.clock_seconds("t")).collect()]
    assert got == [1772409599, 1772323200] + [None] * 10 + [-2]
    times = rows.select(devices.clock_time(devices.clock_seconds("t")).cast("string")).collect()
    assert [times[0][0], times[1][0], times[-1][0]] == [written[0], "2026-03-01 00:00:00", written[-1]]


def test_pauses_of_the_gap_itself_do_not_split(spark):
    # Made-up events: pauses of exactly the gap and one second more, repeats, and a busy device.
    rows = [("a", t, app, 1, 0) for t, app in [(0, "x"), (1800, "x"), (3601, None), (3601, None), (1799, "y")]]
    rows += [("busy", t, f"app{t % 7}", 0, 1) for t in range(0, 20_000, 3)]
    got = {(r.user_key, r.start): tuple(r)[2:] for r in visits(spark.createDataFrame(
        rows, "user_key string, seconds long, app string, impressions long, clicks long")).collect()}
    assert got == {("a", 0): (1800, 3, 3, 0, 2), ("a", 3601): (3601, 2, 2, 0, 0),
                   ("busy", 0): (19998, 6667, 0, 6667, 7)}


def test_late_and_tied_rows_find_the_latest_earlier_one(spark):
    rng = np.random.default_rng(1)
    shown = [("k%d" % k, int(t), "s%02d" % s) for k, t, s in zip(rng.integers(0, 3, 200), rng.integers(0, 4000, 200), rng.integers(0, 50, 200))]
    shown += [("k0", 500, "b"), ("k0", 500, "a")]
    clicks = [("k%d" % (i % 4), int(t), i) for i, t in enumerate(rng.integers(0, 9000, 300))] + [("k0", 500, 300), ("k0", 500, 300)]
    got = latest_before(spark.createDataFrame(clicks, "k string, seconds long, n int"),
                        spark.createDataFrame(shown, "k string, seconds long, s string"), ["k"], "s").collect()
    want = []
    for key, at, number in clicks:
        fits = [(-t, s) for k, t, s in shown if k == key and t <= at]
        best = min(fits) if fits else (None, None)
        want.append((key, at, number, best[1], -best[0] if fits else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_placeholders_join_no_strangers(spark):
    # Made-up ids: ten devices with one all-zero id, one of which has a second event that names no shared id.
    sets = [["IM: 0", f"MC: m{i}", f"AD: a{i}"] for i in range(10)] + [["MC: m0", "ID: x"], ["MC: m0", "ID: x"], ["IM: 0"]]
    sets += [["IM: 7", f"AD: b{i}"] for i in range(3)]  # three partners of a kind are not too many
    got = {r.id: r.person for r in people(spark.createDataFrame([(s,) for s in sets], "ids array<string>")).collect()}
    want = {"IM: 0": None, "ID: x": "AD: a0", "IM: 7": "AD: b0"} | {f"AD: b{i}": "AD: b0" for i in range(3)}
    want |= {f"{k}{i}": f"AD: a{i}" for i in range(10) for k in ("MC: m", "AD: a")}
    assert got == want


def test_people_equal_brute_force(spark, sf001):
    rows = [r.ids for r in devices.events(spark, sf001).select(devices.all_ids().alias("ids")).collect() if r.ids]
    beside = defaultdict(set)
    for ids in rows:
        for a in ids:
            for b in ids:
                if a.split(": ")[0] != b.split(": ")[0]:
                    beside[a, b.split(": ")[0]].add(b)
    shared = {a for (a, _), partners in beside.items() if len(partners) > 3}
    person = {i: i for ids in rows for i in ids}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    for ids in rows:
        own = [root(i) for i in ids if i not in shared]
        for i in own:
            person[i] = min(own)
    want = {i: None if i in shared else root(i) for i in person}
    assert {r.id: r.person for r in devices.person_clusters(spark, sf001).collect()} == want and shared


def test_frequent_sets_equal_a_count_of_all_sets(spark):
    rng = np.random.default_rng(3)
    baskets = {b: {f"i{int(x)}" for x in rng.zipf(1.6, 6) if x < 12} for b in range(200)}
    pairs = spark.createDataFrame([(str(b), i) for b, own in baskets.items() for i in own], "basket string, item string")
    filled = [own for own in baskets.values() if own]
    counts = Counter(c for own in filled for size in range(1, len(own) + 1) for c in combinations(sorted(own), size))
    least, total = max(5, -(-len(filled) // 20)), len(filled)
    want = {s: (n, n / total / np.prod([counts[i,] / total for i in s])) for s, n in counts.items() if len(s) > 1 and n >= least}
    got = {tuple(r["items"]): (r.baskets, r.lift) for r in frequent_sets(pairs, 0.05).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(got[s][0] == want[s][0] and abs(got[s][1] - want[s][1]) < 1e-9 for s in want)
    assert frequent_sets(pairs.where("false")).count() == 0


def test_subtotals_equal_the_single_reports(spark, odd):
    cube = reports.kpi_cube(spark, odd)
    for job, keys in ((reports.kpi_by_region, ["provincename", "cityname"]), (reports.kpi_by_device_type, ["devicetype"]),
                      (reports.kpi_by_network, ["networkmannername"])):
        others = [c for c in cube.columns[:4] if c not in keys]
        part = cube.where(" AND ".join([f"{c} IS NOT NULL" for c in keys] + [f"{c} IS NULL" for c in others])).drop(*others)
        counts = part.columns[:-2]  # sums of amounts differ in the last digits
        assert sorted(part.select(counts).collect()) == sorted(job(spark, odd).select(counts).collect())


def test_alarms_survive_a_restart_and_late_clicks(spark, tmp_path, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_events.parquet")
    one = log.limit(1).withColumns({c: bursts.F.lit("") for c in log.columns if c.startswith(("imei", "mac", "idfa", "openudid", "androidid"))})

    def add(times):
        # Made-up clicks of one device; the first time is repeated as an equal row.
        rows = spark.createDataFrame([(t, f"s{n}") for n, t in enumerate([*times, times[0]][:-1])] + [(times[0], "s0")], "t string, s string")
        (one.crossJoin(rows).withColumns({"requestdate": bursts.F.col("t"), "sessionid": bursts.F.col("s"), "imei": bursts.F.lit("d"),
                                          "requestmode": bursts.F.lit(3), "iseffective": bursts.F.lit(1)})
         .select(log.columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/ad_events.parquet"))

    def alarms():
        return [(r.user_key, str(r.day), str(r.first_alarm), r.peak_clicks)
                for r in bursts.invalid_traffic_stream(spark, str(tmp_path), f"{tmp_path}/state").orderBy("day").collect()]

    add(["2026-03-02 23:30:00", "2026-03-02 23:40:00", "2026-03-02 23:50:00", "2026-03-03 00:10:00"])
    assert alarms() == []
    add(["2026-03-03 00:29:59", "2026-03-03 00:30:00"])
    assert alarms() == [("IM: d", "2026-03-03", "2026-03-03 00:29:59", 5)]
    assert alarms() == [("IM: d", "2026-03-03", "2026-03-03 00:29:59", 5)]
    add(["2026-03-02 23:59:58", "2026-03-02 23:59:59"])  # late
    assert alarms() == [("IM: d", "2026-03-02", "2026-03-02 23:59:59", 5), ("IM: d", "2026-03-03", "2026-03-03 00:10:00", 7)]
