"""Tests for language identification: each signal on synthetic pages, and held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import queries
from tapewatch.llm.addresses import extract_domain, extract_suffix
from tapewatch.llm.corpus import is_held_out, load
from tapewatch.llm.language import identify_languages, extract_language_signals
from tapewatch.llm.language_profiles import fit_language_profiles
from tests.llm.texts import documents, table, with_clashing_columns

SAMPLE_TEXTS = {
    "de": "der hund läuft über die straße und die kinder schauen aus dem fenster nach draußen",
    "en": "the dog walks through the street while the children watch it from their window",
    "fr": "le chien traverse la rue pendant que les enfants le regardent par la fenêtre",
}
# None of these trigrams appear in any language profile.
AMBIGUOUS_TEXT = "qqq zzz"


def make_html_page(text: str, lang: str | None = None) -> str:
    return f'<html{f" lang={lang!r}" if lang else ""}><body><p>{text}</p></body></html>'


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, lang) for lang, text in SAMPLE_TEXTS.items()] + [
        (2, None, "en"),
        (3, "no label"),
    ]
    return fit_language_profiles(with_clashing_columns(documents(spark, rows)))


@pytest.fixture(scope="module")
def verdicts(spark, profiles):
    """Classify the test cases alongside background pages and return predictions by case name."""
    background = [
        ("http://news.example.com/", make_html_page(SAMPLE_TEXTS["en"], "en"))
    ] * 60
    background += [
        ("http://paris.shop.com/", make_html_page(SAMPLE_TEXTS["fr"], "en"))
    ] * 40
    background += [
        ("http://a.verlag.org/", make_html_page(SAMPLE_TEXTS["de"], "de"))
    ] * 20
    cases = {
        "text beats all": (
            "http://news.example.com/x",
            make_html_page(SAMPLE_TEXTS["de"].upper(), "fr"),
        ),
        "host": ("HTTPS://Paris.Shop.com", make_html_page(AMBIGUOUS_TEXT)),
        "domain": ("http://new.shop.com/", make_html_page(AMBIGUOUS_TEXT)),
        "learned suffix": ("http://new.org/", make_html_page(AMBIGUOUS_TEXT)),
        "country suffix": ("http://new.co.at/", make_html_page(AMBIGUOUS_TEXT)),
        "markup": ("http://new.net/", make_html_page(AMBIGUOUS_TEXT, "DE-ch")),
        "default markup": (
            "http://paris.shop.com/",
            make_html_page(AMBIGUOUS_TEXT, "en"),
        ),
        "unknown markup": (
            "http://paris.shop.com/",
            make_html_page(AMBIGUOUS_TEXT, "xx"),
        ),
        "script": (
            None,
            make_html_page(
                f"<script>'</p>{SAMPLE_TEXTS['en'] * 9}'</script>{SAMPLE_TEXTS['fr']}<!-- <b> the"
            ),
        ),
        "no markup": ("http://a.verlag.org/", None),
        "long": (
            "nonsense",
            make_html_page(
                f"{SAMPLE_TEXTS['en']} {SAMPLE_TEXTS['de'] * 9_000}" + "<" * 50_000
            ),
        ),
        "nothing": (None, None),
        "no letters": ("", make_html_page("12 34")),
    }
    rows = [(n, *row) for n, row in enumerate(cases.values())] + [
        (None, *row) for row in background
    ]
    pages = extract_language_signals(with_clashing_columns(table(spark, "pages", rows)))
    result = identify_languages(
        pages.withColumn("host", F.lit("theirs")), profiles
    ).collect()
    assert len(result) == len(rows)
    return {list(cases)[row.page_id]: row for row in result if row.page_id is not None}


@pytest.mark.parametrize(
    ("name", "language"),
    {
        "text beats all": "de",
        "host": "fr",
        "domain": "fr",
        "learned suffix": "de",
        "country suffix": "de",
        "markup": "de",
        "default markup": "fr",
        "unknown markup": "fr",
        "script": "fr",
        "no markup": "de",
        "long": "de",
        "nothing": "und",
        "no letters": "und",
    }.items(),
)
def test_identifies_language_from_each_signal(verdicts, name, language):
    assert verdicts[name].lang == language


def test_confidence_increases_with_evidence(verdicts):
    names = ["nothing", "country suffix", "host", "text beats all"]
    confidences = [verdicts[name].confidence for name in names]
    assert confidences == sorted(set(confidences)) and confidences[0] == 0
    assert verdicts["no markup"].text_lang == "und"


def test_tie_returns_first_language_and_untrained_model_returns_und(spark, profiles):
    pages = extract_language_signals(
        table(spark, "pages", [(1, "http://a.com/", make_html_page(AMBIGUOUS_TEXT))])
    )
    assert identify_languages(pages, profiles).first()[1:3] == (
        "de",
        pytest.approx(1 / 3),
    )
    untrained = fit_language_profiles(documents(spark, []))
    assert identify_languages(pages, untrained).first().lang == "und"


def test_extracts_domains_and_suffixes(spark):
    expected = [
        ("a.b.example.org", "example.org", "org"),
        ("www.paper.co.uk", "paper.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    hosts = spark.createDataFrame([row[:1] for row in expected], ["host"])
    assert (
        hosts.select("host", extract_domain("host"), extract_suffix("host")).collect()
        == expected
    )


def test_accuracy_on_held_out_fold(spark, sample_data):
    labels = load(spark, sample_data, "documents").select(
        "doc_id", F.col("lang").alias("truth")
    )
    labeled = (
        queries.languages(spark, sample_data)
        .join(labels, "doc_id")
        .filter(is_held_out())
    )
    assert (
        labeled.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0]
        > 0.97
    )
