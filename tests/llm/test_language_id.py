"""Language identification tests. All languages, pages and URLs are synthetic."""

import pytest

from linkfield.frames import create_small_dataframe
from linkfield.llm.language_id import fit_text_model, identify_languages
from linkfield.llm.queries import SCHEMAS
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)

SYLLABLES_BY_LANGUAGE = {
    "de": ("sch", "ung", "ei", "ka"),
    "en": SYLLABLES,
    "fr": ("eau", "qué", "oi", "ka"),
}


def make_html_page(seed: int, lang: str, declared_lang: str = "") -> str:
    boilerplate = (
        f"<script>{prose(seed, 300)}</script><nav><a>{prose(seed, 300)}</a></nav>"
    )
    return f'<html lang="{declared_lang}">{boilerplate}<p title="{prose(seed, 99)}">{prose(seed, 40, SYLLABLES_BY_LANGUAGE[lang])}</p></html>'


@pytest.fixture(scope="module")
def found(spark):
    training_rows = [
        (i, prose(i, 100, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for i in range(20)
    ]
    model = fit_text_model(
        with_conflicting_columns(
            documents(spark, [*training_rows, *make_edge_case_texts(), (1, None, "en")])
        )
    )
    pages = [
        (i, f"http://site{i}.big.test/", make_html_page(i, "en", "en"))
        for i in range(100, 160)
    ]
    pages += [
        (i, "http://fr.big.test/", make_html_page(i, "fr", "fr-CA"))
        for i in range(200, 210)
    ]
    pages += [
        (i, f"http://host{i}.klein.test/", make_html_page(i, "de", "xx"))
        for i in range(300, 315)
    ]
    pages += [
        *(
            (1, "http://me@FR.big.test:80/", None),
            (2, "http://new.klein.test/", ""),
            (3, "http://example.fr", ""),
        ),
        *(
            (4, None, "<HTML class=a LANG=FR>"),
            (5, None, '<html lang="xx">'),
            (6, "http://other.test/", "42"),
        ),
        *(
            (7, "http://fr.big.test/", make_html_page(7, "de", "fr")),
            (8, None, None),
            (8, None, None),
            (None, "", "<" * 10**5),
        ),
        *(
            (9, None, '<meta content="fr" http-equiv="Content-Language">'),
            (10, None, "<nav>" + "<b>schung " * 10**5),
        ),
    ]
    rows = identify_languages(
        with_conflicting_columns(
            create_small_dataframe(spark, pages, SCHEMAS["pages"])
        ),
        model,
    ).collect()
    assert len(rows) == len(pages) and all(1 / 3 <= row.confidence <= 1 for row in rows)
    return {row.page_id: row for row in rows}


def test_identifies_language_of_unseen_pages_from_visible_text(found):
    assert all(
        row.lang == ("en", "fr", "de")[i // 100 - 1]
        for i, row in found.items()
        if i and i >= 100
    )
    assert found[10].text_lang == "de"


def test_page_without_text_falls_back_to_host_domain_or_tld(found):
    assert [found[i].lang for i in (1, 2, 3, 6, 8, None)] == [
        "fr",
        "de",
        "fr",
        "en",
        "en",
        "en",
    ]
    assert (found[1].host, found[1].text_lang) == ("fr.big.test", None)


def test_declared_language_mapping_is_learned_from_other_pages(found):
    assert [(found[i].declared_lang, found[i].lang) for i in (4, 9, 5)] == [
        ("fr", "fr"),
        ("fr", "fr"),
        ("xx", "de"),
    ]


def test_unambiguous_text_overrides_declared_language_and_host(found):
    assert found[7].lang == "de"


def test_model_without_languages_predicts_null(spark):
    pages = create_small_dataframe(
        spark, [(1, "http://a.test/", make_html_page(1, "en", "en"))], SCHEMAS["pages"]
    )
    predictions_df = identify_languages(
        pages, fit_text_model(documents(spark, [(1, "text")]))
    )
    assert predictions_df.collect() == [(1, "a.test", "en", None, None, None)]
