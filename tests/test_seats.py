"""Members of groups and chambers by day against a loop over days, with made-up mandates and votes."""

import datetime as dt
import random
from collections import Counter, defaultdict

from hemicycle.operators import mandates
from hemicycle.plans import analytics

PICK = random.Random(5)
DAYS = 40
TERMS = ("uid string, mandates array<struct<ordinal: int, mandate_uid: string, typeOrgane: string, dateDebut: date, dateFin: date, "
         "organe_refs: array<string>>>")


def day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(days=n)


def made_up_terms(members=25):
    def mandate(i, kind, refs):
        start = PICK.choice([None, *range(DAYS)])
        return (i, f"M{i}", kind, start, PICK.choice([None, *range(-2, 15)]), refs)   # some end before they start
    found = {}
    for m in range(members):
        kinds = [("GP", [[f"PO{PICK.randint(1, 3)}"], ["XX"]]), ("ASSEMBLEE", [["A"], ["B"], ["A", "B"], []])]
        rows = [mandate(i, kind, PICK.choice(refs)) for i, (kind, refs) in enumerate(PICK.choices(kinds, k=PICK.randint(0, 6)))]
        found[f"PA{m}"] = [(i, u, k, s, None if n is None else (s or 0) + n, r) for i, u, k, s, n, r in rows]
    return found


def valid(terms, n, kind):
    return [t for t in terms if t[2] == kind and (t[3] is None or t[3] <= n) and (t[4] is None or t[4] >= n)]


def group_on(terms, n):
    """The latest start counts first, then the earliest end, then the last in the document."""
    own = [t for t in valid(terms, n, "GP") if t[5][-1].startswith("PO")]
    return max(own, key=lambda t: (-1 if t[3] is None else t[3], t[4] is not None, -(t[4] or 0), t[0]))[5][-1] if own else None


def frame(spark, terms):
    return spark.createDataFrame([(u, [(i, m, k, day(s), day(e), r) for i, m, k, s, e, r in rows]) for u, rows in terms.items()], TERMS)


def test_seats_equal_a_count_by_day(spark):
    terms = made_up_terms()
    runs = mandates.seat_history(frame(spark, terms)).collect()
    found = Counter()
    for group, start, end, n in runs:
        assert n > 0 and (start is None or end is None or start <= end)
        for d in range(-5, DAYS + 20):
            if (start is None or start <= day(d)) and (end is None or end >= day(d)):
                assert (group, d) not in found
                found[group, d] = n
    assert found == Counter((g, d) for d in range(-5, DAYS + 20) for rows in terms.values() if (g := group_on(rows, d)))
    last = {(r[0], r[2]): r[3] for r in runs}
    assert all(last.get((r[0], r[1] - dt.timedelta(days=1))) != r[3] for r in runs if r[1])   # runs are as long as they can be


def test_full_attendance_equals_a_loop_over_members(spark):
    terms = made_up_terms(150)
    rows, landed = [], dt.datetime(2024, 6, 1)
    for call in range(60):
        chamber, n = PICK.choice(["A", "B", "C", None]), PICK.choice([None, *range(DAYS)])
        for member in PICK.sample([*terms, "PA99", None], PICK.randint(1, 12)):
            group, position = PICK.choice(["PO1", "PO2", "PO3", None]), PICK.choice(["pour", "pour", "contre", "contre", "abstention", "nonVotant"])
            rows += [(call, landed, chamber, f"V{call}", day(n), group, member, position)] * PICK.choice([1, 1, 2])
    expected = {}
    for call in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == call]
        chamber, date = own[0][2], own[0][4]
        if chamber is None or date is None:
            continue
        n = (date - day(0)).days
        counts = defaultdict(Counter)
        for r in own:
            counts[r[5]][r[7]] += 1
        absent = [m for m, t in terms.items() if any(chamber in x[5] for x in valid(t, n, "ASSEMBLEE")) and m not in {r[6] for r in own}]
        added = Counter()
        for m in absent:
            c = counts[group_on(terms[m], n) or "-"]
            top = [p for p in ("pour", "contre", "abstention") if c[p] and c[p] == max(c["pour"], c["contre"], c["abstention"])]
            added[top[0] if len(top) == 1 else None] += 1
        pour, contre = (sum(r[7] == p for r in own) for p in ("pour", "contre"))
        full = pour + added["pour"] > contre + added["contre"]
        expected[f"V{call}"] = (len(absent), added["pour"], added["contre"], pour > contre, full, (pour > contre) != full)
    votes = spark.createDataFrame(rows, "file_id long, landed_at timestamp, chamber string, uid_scrutin string, dateScrutin date, "
                                        "organeRef_groupe string, acteurRef string, vote_position string")
    found = mandates.full_attendance(votes, frame(spark, terms)).collect()
    assert len(found) == len(expected) and {r[0]: tuple(r)[1:] for r in found} == expected
    assert any(r["changed"] for r in found)


def test_jobs_over_landed_files(spark, odd):
    assert analytics.group_seat_history(spark, odd).filter("n_members > 0").count() > 0
    rows = analytics.full_attendance_outcomes(spark, odd).collect()
    assert len({r["uid_scrutin"] for r in rows}) == len(rows) > 0
    assert all(0 <= r["added_pour"] + r["added_contre"] <= r["n_absent"] for r in rows)
