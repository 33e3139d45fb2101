"""Brute-force implementations of the documented rules, used by the tests.

They apply the documented rules to one document at a time in plain Python,
independently of the Spark code, so that the Spark results can be compared
row for row on small tables.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

BOM = "﻿"
EXPRESSED = ("pour", "contre", "abstention")
BLOCKS = (("pours", "pour"), ("contres", "contre"), ("abstentions", "abstention"), ("nonVotants", "nonVotant"))


def load(text: str, strip_bom: bool = True):
    if strip_bom and text.startswith(BOM):
        text = text[1:]
    try:
        return True, json.loads(text)
    except Exception:
        return False, None


def txt(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def get(obj, *path):
    for k in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


def explicit_null(obj, *path) -> bool:
    for k in path[:-1]:
        if not isinstance(obj, dict):
            return False
        obj = obj.get(k)
    return isinstance(obj, dict) and path[-1] in obj and obj[path[-1]] is None


def as_list(v):
    if v is None:
        return []
    if isinstance(v, list):
        return [x for x in v if x is not None]
    return [v]


def latest_per_path(rows):
    best = {}
    for r in rows:
        k = r["path"]
        if k not in best or (r["landed_at"], r["file_id"]) > (best[k]["landed_at"], best[k]["file_id"]):
            best[k] = r
    return list(best.values())


# ------------------------------------------------------------------ members

def member_reason(text):
    ok, d = load(text)
    if not ok:
        return "unparsable", None
    if not isinstance(d, dict) or not isinstance(d.get("acteur"), dict):
        return "no_root", None
    a = d["acteur"]
    nulls = [explicit_null(a, "uid"), explicit_null(a, "etatCivil"), explicit_null(a, "etatCivil", "ident"),
             explicit_null(a, "profession"), explicit_null(a, "profession", "socProcINSEE"),
             explicit_null(a, "mandats"), explicit_null(a, "mandats", "mandat")]
    mandates = as_list(get(a, "mandats", "mandat"))
    nulls += [explicit_null(m, "organes") for m in mandates]
    if any(nulls):
        return "explicit_null", None
    return None, a


def member_row(a):
    mandates = as_list(get(a, "mandats", "mandat"))
    ids = {"GP": None, "PARPOL": None}
    for m in mandates:
        t = get(m, "typeOrgane")
        for ref in as_list(get(m, "organes", "organeRef")):
            ref = txt(ref)
            if t in ids and ref is not None and ref.startswith("PO"):
                ids[t] = ref
    uid = get(a, "uid")
    return (txt(get(uid, "#text")) if isinstance(uid, dict) else None,
            txt(get(a, "etatCivil", "ident", "prenom")), txt(get(a, "etatCivil", "ident", "nom")),
            txt(get(a, "profession", "libelleCourant")), txt(get(a, "profession", "socProcINSEE", "catSocPro")),
            txt(get(a, "uri_hatvp")), ids["GP"], ids["PARPOL"], len(mandates))


def member_flatten(landed):
    rows, quarantine = [], []
    for r in latest_per_path([r for r in landed if r["path"].endswith(".json")]):
        reason, a = member_reason(r["content"])
        if reason:
            quarantine.append((r["file_id"], r["path"], reason))
        else:
            rows.append((r["file_id"], r["path"], *member_row(a)))
    return rows, quarantine


# ------------------------------------------------------------------ votes

def vote_reason(text):
    ok, d = load(text)
    if not ok:
        return "unparsable", None
    if not isinstance(d, dict) or not isinstance(d.get("scrutin"), dict):
        return "no_root", None
    s = d["scrutin"]
    nulls = [explicit_null(s, "titre"), explicit_null(s, "ventilationVotes"),
             explicit_null(s, "ventilationVotes", "organe"), explicit_null(s, "ventilationVotes", "organe", "groupes"),
             explicit_null(s, "ventilationVotes", "organe", "groupes", "groupe")]
    groups = as_list(get(s, "ventilationVotes", "organe", "groupes", "groupe"))
    nulls += [explicit_null(g, "vote") or explicit_null(g, "vote", "decompteNominatif") for g in groups]
    if any(nulls):
        return "explicit_null", None
    return None, s


def strip_ws(t):
    return None if t is None else re.sub(r"^\s+|\s+$", "", t)


def to_int(t):
    t = txt(t)
    if t is None:
        return None
    t2 = t.strip()
    if re.fullmatch(r"[+-]?\d+", t2):
        v = int(t2)
        return v if -2**31 <= v < 2**31 else None
    return None


def vote_rows(s):
    import datetime as dt
    uid = txt(get(s, "uid"))
    d = txt(get(s, "dateScrutin"))
    try:
        date = dt.date.fromisoformat(d) if d and re.fullmatch(r"\d{4}-\d{2}-\d{2}", d) else None
    except ValueError:
        date = None
    titre = strip_ws(txt(get(s, "titre")))
    out = []
    for g in as_list(get(s, "ventilationVotes", "organe", "groupes", "groupe")):
        for block, pos in BLOCKS:
            for v in as_list(get(g, "vote", "decompteNominatif", block, "votant")):
                pd_ = txt(get(v, "parDelegation"))
                out.append((uid, date, titre, txt(get(g, "organeRef")), txt(get(v, "acteurRef")),
                            txt(get(v, "mandatRef")), pos, None if pd_ is None else pd_ == "true",
                            to_int(get(v, "numPlace"))))
    return out


def vote_flatten(landed):
    rows, quarantine = [], []
    for r in latest_per_path([r for r in landed if r["path"].endswith(".json")]):
        reason, s = vote_reason(r["content"])
        if reason:
            quarantine.append((r["file_id"], r["path"], reason))
        else:
            rows += [(r["file_id"], *x) for x in vote_rows(s)]
    return rows, quarantine


# ------------------------------------------------------------------ bodies

def body_flatten(landed):
    rows = []
    for r in latest_per_path([r for r in landed if r["path"].endswith(".json")
                              and "Zone.Identifier" not in r["path"]]):
        ok, d = load(r["content"], strip_bom=False)
        assert ok and isinstance(d, dict) and isinstance(d.get("organe"), dict)
        o = d["organe"]
        if o.get("codeType") not in ("GP", "PARPOL"):
            continue
        lieu = o.get("lieu")
        lieu = lieu if isinstance(lieu, dict) else None
        rows.append((r["file_id"], r["path"], txt(o.get("uid")), txt(o.get("codeType")), txt(o.get("libelle")),
                     txt(o.get("libelleAbrege")), txt(o.get("libelleAbrev")), txt(o.get("regime")),
                     to_int(o.get("legislature")),
                     txt(get(lieu, "region", "libelle")) if lieu else None,
                     txt(get(lieu, "departement", "libelle")) if lieu else None))
    return rows


# ------------------------------------------------------------------ pairs

def pair_counts(votes):
    """votes: iterable of (uid_scrutin, acteurRef, vote_position); returns {(a, b): (sim, tot)}."""
    by_call = defaultdict(list)
    for s, a, p in votes:
        if s is not None and a is not None:
            by_call[s].append((a, p))
    out = defaultdict(lambda: [0, 0])
    for rows in by_call.values():
        for a, pa in rows:
            for b, pb in rows:
                if a < b:
                    c = out[(a, b)]
                    c[1] += 1
                    if pa == pb and pa in EXPRESSED:
                        c[0] += 1
    return {k: tuple(v) for k, v in out.items()}


def multiset(rows):
    return Counter(tuple(r) for r in rows)
