"""Flatten landed member, body and vote documents into typed tables.

Documents are parsed once into VARIANT; fields that may hold one object or a
list are normalised with :func:`as_list`, and every typed column is a
``try_variant_get`` path, so the whole flatten is a projection plus one
``inline`` generator, evaluated in the JVM.

Member and vote documents follow a *strict* null policy: a missing container
is fine, but an explicit JSON ``null`` at a container the flatten walks
through rejects the whole document.  Rejected documents are returned as a
quarantine table with a reason instead of being dropped silently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.json import as_list, as_struct_list, as_text_list, at, is_explicit_null, is_object, parse_document, strip_bom
from hemicycle.functions.text import strip_unicode_space, to_int

UNPARSABLE = "unparsable"
NO_ROOT = "no_root"
EXPLICIT_NULL = "explicit_null"

MEMBER_COLUMNS = ["uid", "prenom", "nom", "profession", "catSocPro", "uri_hatvp", "id_gp", "id_par_pol", "nb_mandats"]
BODY_COLUMNS = ["uid", "codeType", "libelle", "libelleAbrege", "libelleAbrev", "regime", "legislature",
                "region", "departement"]
VOTE_COLUMNS = ["uid_scrutin", "dateScrutin", "titre", "organeRef_groupe", "acteurRef", "mandatRef",
                "vote_position", "parDelegation", "numPlace"]

# Vote blocks of a group's nominative count and the position each one gives.
VOTE_BLOCKS = [("pours", "pour"), ("contres", "contre"), ("abstentions", "abstention"), ("nonVotants", "nonVotant")]
VOTER_FIELDS = ["acteurRef", "mandatRef", "parDelegation", "numPlace"]

# Containers whose explicit null rejects a member document.
MEMBER_NULL_PATHS = ["$.acteur.uid", "$.acteur.etatCivil", "$.acteur.etatCivil.ident", "$.acteur.profession",
                     "$.acteur.profession.socProcINSEE", "$.acteur.mandats", "$.acteur.mandats.mandat"]
# Containers whose explicit null rejects a vote document (per group: vote, decompteNominatif).
VOTE_NULL_PATHS = ["$.scrutin.titre", "$.scrutin.ventilationVotes", "$.scrutin.ventilationVotes.organe",
                   "$.scrutin.ventilationVotes.organe.groupes", "$.scrutin.ventilationVotes.organe.groupes.groupe"]
GROUPS_PATH = "$.scrutin.ventilationVotes.organe.groupes.groupe"


@dataclass
class Flattened:
    """Accepted rows and the quarantine of rejected documents (carry columns + reason)."""

    rows: DataFrame
    quarantine: DataFrame


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _reason(doc: Column, root: str, null_checks: Column) -> Column:
    return (
        F.when(doc.isNull(), F.lit(UNPARSABLE))
        .when(~is_object(doc, f"$.{root}"), F.lit(NO_ROOT))
        .when(null_checks, F.lit(EXPLICIT_NULL))
    )


def parsed(docs: DataFrame, *, strip_mark: bool = True, keep_content: bool = False) -> DataFrame:
    """Add ``doc`` (VARIANT or null) parsed from ``content``; ``content`` is dropped unless kept."""
    text = strip_bom(F.col("content")) if strip_mark else F.col("content")
    keep = [c for c in docs.columns if keep_content or c != "content"]
    # The parsed value comes out of a one-element generator: the optimizer
    # cannot inline it into the many filters and fields that read it, so each
    # document is parsed exactly once.
    return docs.select(*keep, F.explode(F.array(parse_document(text))).alias("doc"))


# ---------------------------------------------------------------- members

def member_reason(doc: Column) -> Column:
    """Why a member document is rejected, or null when it is accepted."""
    mandates = as_list(doc, "$.acteur.mandats.mandat")
    nulls = _any([is_explicit_null(doc, p) for p in MEMBER_NULL_PATHS]
                 + [F.exists(mandates, lambda m: is_explicit_null(m, "$.organes"))])
    return _reason(doc, "acteur", nulls)


def _last_po_ref(mandates: Column, organ_type: str) -> Column:
    refs = F.flatten(F.transform(
        mandates,
        lambda m: F.filter(as_text_list(m, "$.organes.organeRef"),
                           lambda r: (at(m, "$.typeOrgane") == F.lit(organ_type)) & r.startswith("PO")),
    ))
    return F.try_element_at(refs, F.lit(-1))


def member_fields(doc: Column) -> list[Column]:
    """Typed member columns of an accepted member document."""
    mandates = as_list(doc, "$.acteur.mandats.mandat")
    return [
        at(doc, "$.acteur.uid['#text']").alias("uid"),
        at(doc, "$.acteur.etatCivil.ident.prenom").alias("prenom"),
        at(doc, "$.acteur.etatCivil.ident.nom").alias("nom"),
        at(doc, "$.acteur.profession.libelleCourant").alias("profession"),
        at(doc, "$.acteur.profession.socProcINSEE.catSocPro").alias("catSocPro"),
        at(doc, "$.acteur.uri_hatvp").alias("uri_hatvp"),
        _last_po_ref(mandates, "GP").alias("id_gp"),
        _last_po_ref(mandates, "PARPOL").alias("id_par_pol"),
        F.size(mandates).cast("int").alias("nb_mandats"),
    ]


def flatten_members(docs: DataFrame, carry: list[str], *, store: Callable[[DataFrame], DataFrame] | None = None) -> Flattened:
    """One typed member row per accepted document; ``carry`` columns are kept.

    ``store`` writes rows down and reads them back, so that rows and quarantine come from one parse.
    """
    if store is not None:
        found = store(all_members(docs, carry))
        return Flattened(found.filter(F.col("reason").isNull()).drop("reason"),
                         found.filter(F.col("reason").isNotNull()).select(*carry, "reason"))
    p = parsed(docs).withColumn("reason", member_reason(F.col("doc")))
    rows = p.filter(F.col("reason").isNull()).select(*carry, *member_fields(F.col("doc")))
    quarantine = p.filter(F.col("reason").isNotNull()).select(*carry, "reason")
    return Flattened(rows, quarantine)


def all_members(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per member document, rejected ones included: ``carry``, ``reason`` (null: accepted) and the member columns."""
    return parsed(docs).select(*carry, member_reason(F.col("doc")).alias("reason"), *member_fields(F.col("doc")))


def member_mandates(doc: Column) -> Column:
    """Mandates of a member document as ``array<struct>`` with 1-based ordinal."""
    mandates = as_list(doc, "$.acteur.mandats.mandat")
    return F.transform(mandates, lambda m, i: F.struct(
        (i + 1).cast("int").alias("ordinal"),
        at(m, "$.uid").alias("mandate_uid"),
        at(m, "$.typeOrgane").alias("typeOrgane"),
        _iso_date(at(m, "$.dateDebut")).alias("dateDebut"),
        _iso_date(at(m, "$.dateFin")).alias("dateFin"),
        as_text_list(m, "$.organes.organeRef").alias("organe_refs"),
    ))


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


# ---------------------------------------------------------------- bodies

BODY_TYPES = ["GP", "PARPOL"]


def body_fields(doc: Column) -> list[Column]:
    lieu_set = is_object(doc, "$.organe.lieu")
    return [
        at(doc, "$.organe.uid").alias("uid"),
        at(doc, "$.organe.codeType").alias("codeType"),
        at(doc, "$.organe.libelle").alias("libelle"),
        at(doc, "$.organe.libelleAbrege").alias("libelleAbrege"),
        at(doc, "$.organe.libelleAbrev").alias("libelleAbrev"),
        at(doc, "$.organe.regime").alias("regime"),
        to_int(at(doc, "$.organe.legislature")).alias("legislature"),
        F.when(lieu_set, at(doc, "$.organe.lieu.region.libelle")).alias("region"),
        F.when(lieu_set, at(doc, "$.organe.lieu.departement.libelle")).alias("departement"),
    ]


def all_bodies(docs: DataFrame, carry: list[str], *, label: Column | None = None) -> DataFrame:
    """Typed rows of body documents of every type.

    Bodies follow a *fail* policy: a document that is not JSON, has no
    ``organe`` object, or has an object ``lieu`` with a null ``region`` makes
    the job raise when its rows are computed.
    """
    label = label if label is not None else F.col("path")
    p = parsed(docs, strip_mark=False)
    doc = F.col("doc")
    bad = doc.isNull() | ~is_object(doc, "$.organe") | (
        is_object(doc, "$.organe.lieu") & is_explicit_null(doc, "$.organe.lieu.region"))
    checked = p.withColumn(
        "doc",
        F.when(bad, F.raise_error(F.concat(F.lit("unreadable body document: "), label.cast("string"))))
        .otherwise(doc),
    )
    return checked.select(*carry, *body_fields(F.col("doc")))


def flatten_bodies(docs: DataFrame, carry: list[str], *, label: Column | None = None) -> DataFrame:
    """Typed rows of GP and PARPOL body documents; any unreadable document fails the job."""
    return all_bodies(docs, carry, label=label).filter(F.col("codeType").isin(BODY_TYPES))


# ---------------------------------------------------------------- votes

def vote_groups(doc: Column) -> Column:
    """The groups of a vote document as ``array<variant>`` (one group or a list)."""
    return as_list(doc, GROUPS_PATH)


def vote_reason(doc: Column, groups: Column | None = None) -> Column:
    """Why a vote document is rejected, or null when it is accepted.

    ``groups`` is :func:`vote_groups` of the document when already computed.
    """
    groups = vote_groups(doc) if groups is None else groups
    per_group = F.exists(groups, lambda g: is_explicit_null(g, "$.vote")
                         | is_explicit_null(g, "$.vote.decompteNominatif"))
    nulls = _any([is_explicit_null(doc, p) for p in VOTE_NULL_PATHS] + [per_group])
    return _reason(doc, "scrutin", nulls)


def vote_voters(doc: Column, groups: Column | None = None) -> Column:
    """All voter entries of a vote document as ``array<struct>``, in document order."""
    groups = vote_groups(doc) if groups is None else groups

    def block_voters(g: Column, block: str, position: str) -> Column:
        return F.transform(
            as_struct_list(g, f"$.vote.decompteNominatif.{block}.votant", VOTER_FIELDS),
            lambda v: F.struct(
                at(g, "$.organeRef").alias("organeRef_groupe"),
                v["acteurRef"].alias("acteurRef"),
                v["mandatRef"].alias("mandatRef"),
                F.lit(position).alias("vote_position"),
                (v["parDelegation"] == F.lit("true")).alias("parDelegation"),
                to_int(v["numPlace"]).alias("numPlace"),
            ),
        )

    def group_voters(g: Column) -> Column:
        return F.concat(*[block_voters(g, block, position) for block, position in VOTE_BLOCKS])

    return F.flatten(F.transform(groups, group_voters))


def vote_header(doc: Column) -> list[Column]:
    return [
        at(doc, "$.scrutin.uid").alias("uid_scrutin"),
        F.try_to_date(at(doc, "$.scrutin.dateScrutin"), "yyyy-MM-dd").alias("dateScrutin"),
        strip_unicode_space(at(doc, "$.scrutin.titre")).alias("titre"),
    ]


def checked_votes(docs: DataFrame) -> DataFrame:
    """Vote documents parsed, with their groups in ``_groups`` and why they are rejected in ``reason``.

    Both come out of one-element generators like the document itself, as the
    optimizer would otherwise compute them in the filters and again above.
    """
    p = parsed(docs)
    p = p.select("*", F.explode(F.array(vote_groups(F.col("doc")))).alias("_groups"))
    return p.select("*", F.explode(F.array(vote_reason(F.col("doc"), F.col("_groups")))).alias("reason"))


def one_row_per_voter(votes: DataFrame, columns: list[Column | str]) -> DataFrame:
    """``columns`` of each document of :func:`checked_votes` beside every voter entry.

    A document that is rejected or has no voter entry gives one row without
    ``vote_position``, which is set in all rows of voters.  Columns are computed
    before the entries are laid out: in one select with the generator they would
    be computed again for every voter.  An inner generator would compute all
    voters twice, first to leave out documents without any.
    """
    voters = F.when(F.col("reason").isNull(), vote_voters(F.col("doc"), F.col("_groups")))
    ready = votes.select(*columns, voters.alias("_voters"))
    return ready.select(*[c for c in ready.columns if c != "_voters"], F.inline_outer("_voters"))


def flatten_votes(docs: DataFrame, carry: list[str], *, extra: list[Column] | None = None,
                  store: Callable[[DataFrame], DataFrame] | None = None) -> Flattened:
    """One typed row per voter entry of every accepted vote document.

    ``extra`` adds columns computed from ``doc`` (for example the chamber).
    ``store`` writes rows down and reads them back, so that rows and quarantine come from one parse.
    """
    p = checked_votes(docs)
    columns = [*carry, *vote_header(F.col("doc")), *(extra or [])]
    if store is None:
        found = one_row_per_voter(p, columns)
    else:
        p = found = store(one_row_per_voter(p, [*columns, "reason"]))
    voters = found.filter(F.col("vote_position").isNotNull())
    names = [c for c in voters.columns if c not in [*VOTE_COLUMNS, "reason"]] + VOTE_COLUMNS
    quarantine = p.filter(F.col("reason").isNotNull()).select(*carry, "reason")
    return Flattened(voters.select(*names), quarantine)


def all_votes(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Rows of every vote document: ``carry``, ``reason`` (null: accepted) and the vote columns.

    A document that is rejected or has no voter entry gives one row without ``vote_position``.
    """
    rows = one_row_per_voter(checked_votes(docs), [*carry, "reason", *vote_header(F.col("doc"))])
    return rows.select(*carry, "reason", *VOTE_COLUMNS)


def accepted_vote_headers(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per accepted vote document: carry columns, header fields and the chamber."""
    p = parsed(docs, keep_content="content" in carry).withColumn("reason", vote_reason(F.col("doc")))
    return p.filter(F.col("reason").isNull()).select(
        *carry, *vote_header(F.col("doc")), at(F.col("doc"), "$.scrutin.organeRef").alias("chamber"))
