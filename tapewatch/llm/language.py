"""Page language identification by Bayesian fusion of text, markup and URL signals.

    P(language | page)  is proportional to
    P(text | language) * P(declared language | language) * P(language | host)

The last two are estimated from the input pages by aggregating their text-based probabilities. A
host's prior is smoothed towards its domain's, the domain's towards its suffix's, and the suffix's
towards the whole corpus and the languages of the suffix's country. Each level excludes the pages of
the level below, so no page is evidence for itself. Markup is weighted by its agreement with the
text, so a language that templates declare by default gets little weight.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.addresses import extract_domain, extract_host, extract_suffix
from tapewatch.llm.frames import Store, skew_lookup_join, scratch_tables, stored
from tapewatch.llm.language_profiles import LanguageProfiles

UNDETERMINED = "und"

# Country-code TLDs associated with each language.
COUNTRIES = {
    "de": "de at ch li",
    "en": "uk us au nz ie ca",
    "es": "es mx ar cl pe ve uy",
    "fr": "fr be ch ca lu",
    "it": "it ch",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl be",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw hk",
}

# Assumed accuracy of markup and country suffixes before any pages are observed.
_PRIOR_RELIABILITY = 0.8

_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\s[^<>]*?(?<![\w-])lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,10};"


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the ``declared`` language and ``text`` without boilerplate."""
    return pages.select(
        "page_id",
        "url",
        F.nullif(
            F.lower(F.regexp_extract("html", _DECLARED_LANG_PATTERN, 1)), F.lit("")
        ).alias("declared"),
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
    )


def _normalize_weights(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return F.zip_with(
        weights,
        F.array_repeat(total, F.size(weights)),
        lambda weight, norm: weight / norm,
    )


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _smooth_shares(
    prior: Column, parent: str, child: Column | str, strength: float
) -> Column:
    """Return language shares of ``parent`` minus ``child`` counts, smoothed towards ``prior``."""
    siblings = F.zip_with(
        parent, child, lambda total, part: F.greatest(total - part, F.lit(0.0))
    )
    return _normalize_weights(
        F.zip_with(siblings, prior, lambda count, share: count + strength * share)
    )


def _aggregate_language_counts(
    df: DataFrame, key: Column, num_languages: int
) -> DataFrame:
    """Sum the page count (``pages``) and the per-language soft counts (``seen``) by ``key``."""
    sums = [
        F.coalesce(F.sum(F.col("seen")[i]), F.lit(0.0)) for i in range(num_languages)
    ]
    return df.groupBy(key).agg(
        F.sum("pages").alias("pages"), F.array(*sums).alias("seen")
    )


def _fit_markup_model(
    pages: DataFrame, languages: tuple[str, ...], strength: float
) -> tuple[DataFrame, np.ndarray]:
    """Estimate P(declared language | language) and the language distribution of the corpus."""
    num_languages = len(languages)
    declared_idx = F.coalesce(
        F.array_position(F.lit(list(languages)), F.col("declared")), F.lit(0)
    )
    counts = np.zeros((num_languages + 1, num_languages))
    for row in _aggregate_language_counts(
        pages, declared_idx.alias("which"), num_languages
    ).collect():
        counts[row.which] = row.seen
    prior = (
        _PRIOR_RELIABILITY * np.eye(num_languages)
        + (1 - _PRIOR_RELIABILITY) / num_languages
    )
    declared_counts = counts[1:] + strength * prior
    likelihoods = list(
        zip(languages, (declared_counts / declared_counts.sum(axis=0)).tolist())
    )
    corpus_counts = counts.sum(axis=0) + strength / num_languages
    markup_df = pages.sparkSession.createDataFrame(
        likelihoods, "declared string, markup array<double>"
    )
    return markup_df, corpus_counts / corpus_counts.sum()


def _country_prior(languages: tuple[str, ...], corpus_shares: np.ndarray) -> Column:
    """Reweight the corpus shares towards the languages of the country in ``suffix``."""
    country = F.substring_index("suffix", ".", -1)
    is_local = F.array(
        *[
            country.isin(COUNTRIES.get(lang, "").split()).cast("double")
            for lang in languages
        ]
    )
    odds = _PRIOR_RELIABILITY / (1 - _PRIOR_RELIABILITY)
    return _normalize_weights(
        F.zip_with(
            F.lit(corpus_shares), is_local, lambda share, flag: share + odds * flag
        )
    )


def _compute_host_priors(
    pages: DataFrame,
    country_prior: Column,
    num_languages: int,
    strength: float,
    store: Store,
) -> DataFrame:
    """Return each host's language counts (``seen``) and its ``prior`` from all other pages."""
    domain = extract_domain("host").alias("domain")
    suffix = extract_suffix("domain").alias("suffix")
    hosts = store(_aggregate_language_counts(pages, F.col("host"), num_languages))
    domains = store(_aggregate_language_counts(hosts, domain, num_languages))
    priors_df = _aggregate_language_counts(domains, suffix, num_languages).withColumn(
        "prior", country_prior
    )
    for level_df, join_key, key_expr in [
        (domains, "suffix", suffix),
        (hosts, "domain", domain),
    ]:
        parents = store(
            priors_df.selectExpr(
                join_key, "pages AS all_pages", "seen AS all_seen", "prior"
            )
        )
        prior = _smooth_shares(F.col("prior"), "all_seen", "seen", strength).alias(
            "prior"
        )
        priors_df = skew_lookup_join(
            level_df.select("*", key_expr), parents, [join_key], "all_pages"
        )
        priors_df = priors_df.select(*level_df.columns, prior)
    return priors_df


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    ids: tuple[str, ...] = ("page_id",),
    strength: float = 5.0,
) -> DataFrame:
    """Predict the language of each row of ``pages`` from ``text``, ``url`` and ``declared``.

    Returns the ``ids`` columns, the most likely ``lang``, its posterior ``confidence``, and the
    text-only prediction ``text_lang``. ``strength`` is the pseudocount of each prior, in pages.

    Null signals are ignored, as are texts without letters and declared languages without a
    profile. A row with no usable signal gets ``und`` with confidence 0. Ties go to the language
    that sorts first. Duplicate rows and rows with null ids are processed like any other.
    """
    languages = profiles.languages
    num_languages = len(profiles.languages)
    scored_df = stored(
        pages.select(
            F.struct(*ids).alias("ids"),
            extract_host("url").alias("host"),
            "declared",
            profiles.likelihoods("text").alias("own"),
        )
    )
    counts_df = scored_df.withColumns({"seen": F.col("own"), "pages": F.lit(1)})
    markup_df, corpus_shares = _fit_markup_model(counts_df, languages, strength)
    with scratch_tables(pages.sparkSession) as store:
        country_prior = _country_prior(languages, corpus_shares)
        hosts = stored(
            _compute_host_priors(
                counts_df, country_prior, num_languages, strength, store
            )
        )

    def predict_language(probs_col: str, is_unknown: Column) -> Column:
        idx = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.when(is_unknown, UNDETERMINED).otherwise(
            F.element_at(F.lit(list(languages)), idx)
        )

    zeros = F.lit([0.0] * num_languages)
    ones = F.lit([1.0] * num_languages)
    prior = _smooth_shares(F.col("prior"), "seen", F.coalesce("own", zeros), strength)
    likelihood = _elementwise_product(
        F.coalesce("own", ones), F.coalesce("markup", ones)
    )
    no_signal = F.isnull("own") & F.isnull("markup") & (F.col("host") == "")
    return (
        skew_lookup_join(scored_df, hosts, ["host"], "pages")
        .join(F.broadcast(markup_df), "declared", "left")
        .withColumn(
            "posterior", _normalize_weights(_elementwise_product(prior, likelihood))
        )
        .select(
            "ids.*",
            predict_language("posterior", no_signal).alias("lang"),
            F.when(no_signal, 0.0)
            .otherwise(F.array_max("posterior"))
            .alias("confidence"),
            predict_language("own", F.isnull("own")).alias("text_lang"),
        )
    )
