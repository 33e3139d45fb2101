"""Group and member statistics against pandas brute force on the odd tables."""

from collections import Counter, defaultdict

import pytest

from hemicycle.plans import analytics, ingest

EXPRESSED = ("pour", "contre", "abstention")


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [r.asDict() for r in ingest.votes(spark, odd).collect()]


def majority(c):
    top = max(c.get(p, 0) for p in EXPRESSED)
    winners = [p for p in EXPRESSED if c.get(p, 0) == top]
    return None if top == 0 or len(winners) > 1 else winners[0]


def group_counts(rows):
    g = defaultdict(Counter)
    for r in rows:
        if r["organeRef_groupe"] is not None:
            g[(r["uid_scrutin"], r["organeRef_groupe"])][r["vote_position"]] += 1
    return g


def test_group_positions(spark, odd, rows):
    exp = {k: (c["pour"], c["contre"], c["abstention"], c["nonVotant"], majority(c)) for k, c in group_counts(rows).items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in analytics.group_position_by_scrutin(spark, odd).collect()}
    assert got == exp


def test_group_cohesion(spark, odd, rows):
    shares = defaultdict(list)
    for (s, g), c in group_counts(rows).items():
        n = sum(c[p] for p in EXPRESSED)
        if n:
            shares[g].append(max(c[p] for p in EXPRESSED) / n)
    got = {r[0]: r for r in analytics.group_cohesion(spark, odd).collect()}
    assert set(got) == set(shares)
    for g, sh in shares.items():
        assert got[g]["n_scrutins"] == len(sh)
        assert got[g]["cohesion"] == pytest.approx(sum(sh) / len(sh))
        assert got[g]["min_share"] == pytest.approx(min(sh))


def test_loyalty_and_dissent(spark, odd, rows):
    maj = {k: majority(c) for k, c in group_counts(rows).items()}
    distinct = {(r["uid_scrutin"], r["acteurRef"], r["organeRef_groupe"], r["vote_position"]) for r in rows
                if r["acteurRef"] is not None and r["organeRef_groupe"] is not None and r["vote_position"] in EXPRESSED
                and maj.get((r["uid_scrutin"], r["organeRef_groupe"])) is not None}
    loyal = defaultdict(lambda: [0, 0])
    for s, a, g, p in distinct:
        loyal[a][0] += 1
        loyal[a][1] += p == maj[(s, g)]
    got = {r[0]: (r[1], r[2]) for r in analytics.member_group_loyalty(spark, odd).collect()}
    assert got == {a: tuple(v) for a, v in loyal.items()}
    dis = {(s, a, g, p) for s, a, g, p in distinct if p != maj[(s, g)]}
    got_d = {(r[0], r[1], r[2], r[3]) for r in analytics.dissent_votes(spark, odd).collect()}
    assert got_d == dis


def test_scrutin_summary_and_participation(spark, odd, rows):
    by = defaultdict(list)
    for r in rows:
        by[r["uid_scrutin"]].append(r)
    got = {r["uid_scrutin"]: r for r in analytics.scrutin_summary(spark, odd).collect()}
    assert set(got) == set(by)
    for s, rs in by.items():
        c = Counter(r["vote_position"] for r in rs)
        g = got[s]
        assert (g["n_pour"], g["n_contre"], g["n_abstention"], g["n_non_votant"], g["n_rows"]) == (
            c["pour"], c["contre"], c["abstention"], c["nonVotant"], len(rs))
        assert g["n_members"] == len({r["acteurRef"] for r in rs if r["acteurRef"] is not None})
        assert g["n_delegated"] == sum(1 for r in rs if r["parDelegation"])
    part = {r["acteurRef"]: r for r in analytics.member_participation(spark, odd).collect()}
    m = defaultdict(list)
    for r in rows:
        if r["acteurRef"] is not None:
            m[r["acteurRef"]].append(r)
    assert set(part) == set(m)
    for a, rs in m.items():
        p = part[a]
        assert p["n_scrutins"] == len({r["uid_scrutin"] for r in rs if r["uid_scrutin"] is not None})
        assert p["n_expressed"] == len({r["uid_scrutin"] for r in rs if r["vote_position"] in EXPRESSED})
        assert p["n_non_votant"] == len({r["uid_scrutin"] for r in rs if r["vote_position"] == "nonVotant"})
        dates = [r["dateScrutin"] for r in rs if r["dateScrutin"] is not None]
        assert p["first_date"] == (min(dates) if dates else None)


def test_duplicates_and_switches(spark, odd, rows):
    c = Counter((r["uid_scrutin"], r["acteurRef"]) for r in rows if r["acteurRef"] is not None)
    got = {(r[0], r[1]): r[2] for r in analytics.duplicate_ballots(spark, odd).collect()}
    assert got == {k: n for k, n in c.items() if n >= 2}
    day = defaultdict(dict)
    for r in rows:
        if r["acteurRef"] and r["organeRef_groupe"] and r["dateScrutin"]:
            d = day[r["acteurRef"]]
            d[r["dateScrutin"]] = min(d.get(r["dateScrutin"], r["organeRef_groupe"]), r["organeRef_groupe"])
    exp = set()
    for a, d in day.items():
        prev = None
        for date in sorted(d):
            if prev is not None and d[date] != prev:
                exp.add((a, date, prev, d[date]))
            prev = d[date]
    assert {tuple(r) for r in analytics.group_switch_history(spark, odd).collect()} == exp


def test_delegation_share(spark, odd, rows):
    g = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        if r["organeRef_groupe"] is not None:
            x = g[r["organeRef_groupe"]]
            x[0] += 1
            if r["parDelegation"]:
                x[1] += 1
                if r["acteurRef"] is not None:
                    x[2].add(r["acteurRef"])
    got = {r[0]: (r[1], r[2], r[4]) for r in analytics.delegation_share(spark, odd).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in g.items()}
