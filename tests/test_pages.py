"""Extraction rules over page facts, on small made-up pages."""

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.markup import collect_facts
from crawlframe.operators import pages as P

B = "https://www.directory.example"


def _one(spark, html, expr_fn, url=B + "/fr/d/x/y-1"):
    df = spark.createDataFrame([(url, html)], "url string, html string")
    return P.with_facts(df).select(expr_fn(F.col("f")).alias("v")).first().v


def test_h1_fragments_are_glued(spark):
    assert _one(spark, "<h1> Eau <b>Vive</b> </h1>", P.page_name) == "EauVive"


def test_h1_entities_decoded_and_scripts_excluded(spark):
    html = "<h1>A &amp; B<script>var x = 1;</script></h1>"
    assert _one(spark, html, P.page_name) == "A & B"


@pytest.mark.parametrize(
    "text,zipcode,city",
    [("2502 Biel/Bienne", "2502", "Biel"), ("Case postale 1234 CH-1211 Genève", "1234", "CH-"),
     ("123456 Ville", "23456", "Ville"), ("Rue 1,<br>9000 St. Gallen", "9000", "St"), ("no digits", None, None)],
)
def test_address_fallback(spark, text, zipcode, city):
    html = f"<address>{text}</address>"
    got = _one(spark, html, lambda f: F.struct(P.address_zipcode(P.page_address(f)).alias("z"), P.address_city(P.page_address(f)).alias("c")))
    assert (got.z, got.c) == (zipcode, city)


def test_address_text_joined_with_spaces(spark):
    assert _one(spark, "<address>Rue du Lac 5,<br>1201 Genève</address>", P.page_address) == "Rue du Lac 5, 1201 Genève"


def test_phone_from_text_node_keeps_all_digits(spark):
    assert _one(spark, "<p>Bureau 3, tel 022 000 00 00</p>", P.page_phone) == "30220000000"


def test_empty_tel_link_blocks_the_fallback(spark):
    assert _one(spark, '<p>Bureau 3, tel 022 000 00 00</p><a href="tel:">x</a>', P.page_phone) is None


def test_phone_in_comment_counts_but_not_across_nodes(spark):
    # An ad comment looks like a phone number; made-up markup.
    assert _one(spark, "<p>12</p><!-- ad 1234567 -->", P.page_phone) == "1234567"
    assert _one(spark, "<p>12<b>345</b>678</p>", P.page_phone) is None


def test_tel_link_kept_as_written(spark):
    assert _one(spark, '<a href="tel:+41 22 000 00 01">x</a>', P.page_phone) == "+41 22 000 00 01"


def test_email_keeps_query_tail(spark):
    assert _one(spark, '<a href="mailto:a@firm.example?subject=Hi">m</a>', P.page_email) == "a@firm.example?subject=Hi"


def test_website_fallback_skips_links_mentioning_the_domain(spark):
    html = '<a href="https://firm.example/?from=directory.example">a</a><a href="https://social.example/">b</a>'
    got = _one(spark, html, lambda f: P.page_website(P.website_link(f), P.http_hrefs(f), F.lit("directory.example")))
    assert got == "https://social.example/"


def test_website_marked_anchor_wins(spark):
    html = '<a href="https://social.example/">b</a><a data-testid="Website-Link" href=" https://firm.example/ ">w</a>'
    got = _one(spark, html, lambda f: P.page_website(P.website_link(f), P.http_hrefs(f), F.lit("directory.example")))
    assert got == "https://firm.example/"


def _next(spark, html, url=B + "/fr/search?what=x&where=1201"):
    labels = F.array(F.lit("suivant"), F.lit("next"))
    return _one(spark, html, lambda f: P.next_page_url(f, labels), url)


def test_button_without_href_ends_the_chain(spark):
    assert _next(spark, '<button>Suivant</button><a href="?p=2">Next</a>') is None


def test_rel_token_list_is_followed(spark):
    assert _next(spark, '<a rel="nofollow next" href="?p=2">&raquo;</a>') == B + "/fr/search?p=2"


def test_link_rel_next_comes_first(spark):
    html = '<a href="?p=3">Suivant</a><link rel="next" href="/fr/search?p=2">'
    assert _next(spark, html) == B + "/fr/search?p=2"


def test_listing_paths_drop_params_query_and_fragment(spark):
    html = '<a href="https://other.example/de/d/x;v=1?a=1#b">a</a><a href="http://[bad/fr/d/x">bad</a><a href=" ">e</a>'
    paths = _one(spark, html, P.link_paths)
    assert paths == ["/de/d/x"]
    url = spark.range(1).select(
        P.listing_url(F.lit("/de/d/x"), F.lit(B), F.array(*[F.lit(x) for x in ["fr", "de"]]), F.lit("d")).alias("u")
    ).first().u
    assert url == B + "/de/d/x"


def test_lenient_tree_rules():
    facts = collect_facts(B, '<p><b>unclosed<h1>Name</h1></p></div><script>var t = "</p>";</script><address>A<br>1201 X</address>')
    assert facts["h1_texts"] == ["Name"]
    assert facts["address_texts"] == ["A", "1201 X"]


def test_jsonld_selection_and_truthiness(spark):
    html = (
        '<script type="application/ld+json">{"@type": "Organization", "name": </script>'
        '<script type="application/ld+json">[{"@type": "WebSite"}, {"@type": [7, "Store"], "name": "", '
        '"telephone": 0, "email": "0", "url": true, "address": {"postalCode": 1201.0}}]</script>'
        '<script type="application/ld+json">{"@type": "Dentist", "name": "Second"}</script>'
        '<script type="application/ld+json">{"@graph": [{"@type": "Store", "name": "Decoy"}]}</script>'
        '<script type="application/ld+json">{"@type": "Plumber", "name": "Sub"}</script>'
    )
    accepted = F.array(*[F.lit(t) for t in ["localbusiness", "organization", "dentist", "store"]])
    entity = _one(spark, html, lambda f: P.business_entity(P.jsonld_entities(f), accepted))
    assert entity.ordinal == 1
    assert entity.types == ["7", "store"]
    assert (entity.name, entity.phone, entity.email, entity.website, entity.zipcode) == (None, None, "0", "true", "1201")
    ents = _one(spark, html, P.jsonld_entities)
    assert [e.ordinal for e in ents] == [0, 1, 2, 3, 4]
    assert ents[4].types == ["plumber"]
