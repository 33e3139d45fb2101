"""Language evidence on short texts made up for the test."""

import random

from hemicycle.llm.languages import identify, labelled_texts, page_evidence, train

WORDS = {
    "en": "the of and to in is that for it was with on as be at by this have from not are".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "le la les de des et en un une que est pour qui dans ce il sur pas au plus avec".split(),
    "es": "el la los de que y en un una por con no para es al lo como más pero sus le ya".split(),
}
PICK = random.Random(11)


def text(language, n):
    return " ".join(PICK.choices(WORDS[language], k=n))


TABLE = train({k: [text(k, 300) for _ in range(20)] for k in ("de", "en", "es", "fr")})
SCHEMA = "id long, text string, declared string, suffix string, host string, language string"


def found(spark, rows):
    return {r["id"]: r["language"] for r in identify(spark.createDataFrame(rows, SCHEMA), TABLE).collect()}


def test_texts_are_identified_whatever_is_declared(spark):
    rows = [(i, text(k, 40), PICK.choice(["en", None, "x-klingon", "de-AT"]), "org", f"host{i % 5}", "clashing name")
            for i, k in enumerate(list(WORDS) * 25)]
    result = found(spark, rows)
    assert result == {i: k for i, k in enumerate(list(WORDS) * 25)}


def test_host_and_markup_decide_for_texts_that_say_nothing(spark):
    rows = [(i, text("fr", 40), "fr", "org", "fr.example", "") for i in range(30)]
    rows += [(i, text("de", 40), "de", "com", "de.example", "") for i in range(100, 130)]
    odd = [(500, "", None, "org", "fr.example", ""), (501, None, "de", "com", "de.example", ""),
           (502, "", "de", "com", "new.example", ""), (503, None, None, None, None, "")]
    result = found(spark, rows + odd + odd[:1])
    assert [result[i] for i in (500, 501, 502)] == ["fr", "de", "de"]
    assert len(result) == 64


def test_signs_without_language_are_unknown(spark):
    junk = "".join(chr(PICK.randint(33, 126)) for _ in range(3000))
    assert found(spark, [(1, junk, None, None, "a", ""), (2, text("en", 300), None, None, "a", "")]) == {1: "und", 2: "en"}


def test_empty_table_and_many_hosts(spark, monkeypatch):
    from hemicycle.llm import languages
    rows = [(i, text("es", 30), None, "es", f"h{i % 3}", "") for i in range(20)]
    assert found(spark, rows) == {i: "es" for i in range(20)}
    monkeypatch.setattr(languages, "BROADCAST_HOSTS", 0)
    assert found(spark, rows) == {i: "es" for i in range(20)}
    assert identify(spark.createDataFrame([], SCHEMA), TABLE).count() == 0


def test_page_evidence_reads_markup_and_address(spark):
    html = '<!doctype html><HTML class=a lang="fr-CA"><script>if (a < b) "</p>"</script><p>Bon<b>jour</b></p><!-- x --></html>'
    rows = [(1, "https://News.Example.fr/a", html), (2, "no address", "plain"), (3, None, None)]
    out = {r["page_id"]: r for r in page_evidence(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (out[1]["declared"], out[1]["suffix"], out[1]["host"], out[1]["text"].split()) == ("fr", "fr", "news.example.fr", ["Bon", "jour"])
    assert (out[2]["declared"], out[2]["host"], out[2]["text"], out[3]["text"]) == (None, None, "plain", None)


def test_training_texts_are_bounded(spark):
    rows = [(i, text("en", 3), "en" if i % 2 else "de") for i in range(40)]
    sample = labelled_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ("de", "en"), 7)
    assert {k: len(v) for k, v in sample.items()} == {"de": 7, "en": 7}
