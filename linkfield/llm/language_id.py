"""Language identification for web pages from their text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | host)

The text model is naive Bayes on byte trigrams. It gives each page a soft vote (its normalised text
likelihoods). Aggregated votes estimate the other two factors: the reliability of each declared
language, and a hierarchical prior over the top-level domain (TLD), domain and host. A page's vote is
excluded from its own prior. The likelihood dominates for long texts; short ones rely on the prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.frames import with_columns_evaluated_once
from linkfield.llm.batches import (
    ALPHABETIC_BYTE_TABLE,
    owners,
    slice_by_bytes,
    lookup_word_indices,
    make_text_udf,
    translate_bytes,
)
from linkfield.llm.columns import let, url_host
from linkfield.llm.groups import aggregate_salted_groups, with_salt
from linkfield.storage.scratch import save

# The model stores one row of trigram hash buckets per language, so these limits cap it at 64 MB.
MAX_LANGUAGES, TRIGRAM_BITS = 256, 16
TRIGRAM_SMOOTHING = 0.1
# Trigrams within a text are correlated, so its effective sample size is capped at 1 / TRIGRAM_CORRELATION.
TRIGRAM_CORRELATION = 0.05
# Pseudo-count, in pages, that each level of the prior contributes to the level below it.
PRIOR_PAGES = 4.0
# Prior reliability of a language declaration and of a country-code TLD, before observing any pages.
DECLARATION_TRUST, SUFFIX_TRUST = 0.9, 0.8

# Country-code TLDs with a single dominant language.
COUNTRY_SUFFIXES = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Scripts, styles, comments, tags and entities. An unclosed script, style or comment matches to the end of the page.
MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,10};"
)
# Menus and footers are often in the language of the site, not of the page.
BOILERPLATE_PATTERN = r"(?is)<(nav|footer|aside)\b(?:[^<]++|<(?!/?\1\b))*+</\1\s*>"
LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
URL_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model: sorted ``languages``, each with a row of trigram log probabilities in ``log_chances``."""

    languages: Sequence[str]
    log_chances: np.ndarray

    def votes(self, text: Column) -> Column:
        """Return per-language likelihoods normalised to sum to 1. They are uniform if the text has no letters."""
        return make_text_udf(self._votes, "array<double>")(text)

    def _votes(self, texts: pa.Array) -> pa.Array:
        trigrams, text_idx = _hash_trigrams(texts)
        log_likelihoods = np.array(
            [
                np.bincount(text_idx, row[trigrams], len(texts))
                for row in self.log_chances
            ]
        )
        tempered = log_likelihoods / (
            1 + TRIGRAM_CORRELATION * (np.bincount(text_idx, minlength=len(texts)) - 1)
        )
        weights = np.exp(tempered - tempered.max(axis=0))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        return pa.ListArray.from_arrays(
            offsets, (weights / weights.sum(axis=0)).T.ravel()
        )


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the trigram model on ``text, lang`` rows, ignoring rows where either is null."""
    labelled = docs.select("text", "lang").dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    n_cells = len(languages) << TRIGRAM_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(n_cells, np.int64)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            trigrams, text_idx = _hash_trigrams(sub_batch["text"])
            language_idx = lookup_word_indices(
                pa.array(languages, sub_batch["lang"].type), sub_batch["lang"]
            )
            np.add.at(
                partial_counts, language_idx[text_idx] << TRIGRAM_BITS | trigrams, 1
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        labelled.mapInArrow(count_trigrams, "cell bigint, seen bigint")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << TRIGRAM_BITS), TRIGRAM_SMOOTHING)
    counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
    return TextModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each ``page_id, url, html`` row.

    The output also includes ``host``, ``declared_lang`` from the markup and the text-only prediction
    ``text_lang``. Missing signals are ignored: a null or empty page is classified by its URL and has a
    null text_lang, and a page without a host uses the global prior. Ties go to the lowest language
    code. Duplicate rows each contribute a vote and get identical results. A model with no languages
    returns null for lang, text_lang and confidence.
    """
    html = F.col("html")
    host = F.nullif(url_host(F.col("url")), F.lit(""))
    declared_lang = F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in LANG_DECLARATION_PATTERNS
        )
    )
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    metadata_cols = [
        "page_id",
        hostname.alias("host"),
        F.lower(declared_lang).alias("declared_lang"),
    ]
    if not model.languages:
        null_exprs = (
            "string(NULL) AS text_lang",
            "string(NULL) AS lang",
            "double(NULL) AS confidence",
        )
        return pages.select(*metadata_cols, *map(F.expr, null_exprs))

    visible_text = F.regexp_replace(
        F.regexp_replace(html, BOILERPLATE_PATTERN, " "), MARKUP_PATTERN, " "
    )
    page_votes = pages.select(
        *metadata_cols, model.votes(visible_text).alias("vote"), "url"
    )
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(model.languages))))
    group_keys = {
        "declared": F.col("declared_lang"),
        "suffix": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "host": F.col("host"),
    }
    page_votes = page_votes.withColumns(
        {f"{level}_key": F.nvl(key, F.lit("")) for level, key in group_keys.items()}
    )
    page_votes = save(
        with_salt(page_votes, "page_id", "url").drop("url"), votes=vote_sums
    )
    enriched = page_votes.table
    for level in group_keys:
        level_votes = aggregate_salted_groups(
            page_votes.table, f"{level}_key", **{f"{level}_votes": vote_sums}
        )
        enriched = enriched.join(level_votes, [f"{level}_key", "salt"])

    global_votes = F.lit([votes or 0.0 for votes in page_votes.totals["votes"]])
    languages = F.lit(list(model.languages))
    enriched = with_columns_evaluated_once(
        enriched, prior=_url_prior(languages, global_votes)
    )

    def compute_joint_prob(language: Column, i: Column) -> Column:
        return (
            F.col("vote")[i]
            * _declaration_likelihood(language, i, global_votes)
            * F.col("prior")[i]
        )

    def get_top_language(probs_col: str) -> Column:
        return languages[
            (F.array_position(probs_col, F.array_max(probs_col)) - 1).cast("int")
        ]

    has_text_signal = F.array_max("vote") > F.array_min("vote")
    return with_columns_evaluated_once(
        enriched,
        posterior=_normalise_weights(F.transform(languages, compute_joint_prob)),
    ).select(
        *("page_id", "host", "declared_lang"),
        F.when(has_text_signal, get_top_language("vote")).alias("text_lang"),
        get_top_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
    )


def _url_prior(languages: Column, global_votes: Column) -> Column:
    """Build the prior from the global level down to the host, excluding each child level's votes from its parent."""

    def update_prior(prior: Column, votes: Column, child_votes: Column) -> Column:
        return _normalise_weights(
            F.transform(
                prior,
                lambda p, i: PRIOR_PAGES * p
                + F.greatest(votes[i] - child_votes[i], F.lit(0)),
            )
        )

    uniform_prior = F.array_repeat(1 / F.size(languages), F.size(languages))
    level_votes = [*(F.col(f"{level}_votes") for level in URL_LEVELS), F.col("vote")]
    lang_by_tld = {
        tld: language for language, tlds in COUNTRY_SUFFIXES.items() for tld in tlds
    }
    tld_lang = F.try_element_at(
        F.map_from_arrays(F.lit(list(lang_by_tld)), F.lit(list(lang_by_tld.values()))),
        "suffix_key",
    )
    boost = SUFFIX_TRUST / (1 - SUFFIX_TRUST)
    prior = update_prior(uniform_prior, global_votes, level_votes[0])
    prior = _normalise_weights(
        F.zip_with(
            prior,
            languages,
            lambda p, lang: F.when(lang == tld_lang, p + boost).otherwise(p),
        )
    )
    for parent_votes, child_votes in zip(level_votes, level_votes[1:]):
        prior = update_prior(prior, parent_votes, child_votes)
    return F.when(
        F.col("host").isNull(),
        update_prior(uniform_prior, global_votes, level_votes[-1]),
    ).otherwise(prior)


def _declaration_likelihood(
    language: Column, i: Column, global_votes: Column
) -> Column:
    """Estimate P(declaration | language): the smoothed fraction of its other pages with the same declaration."""
    declared_lang = F.col("declared_lang")
    page_vote = F.col("vote")[i]
    prior = F.when(declared_lang == language, DECLARATION_TRUST).otherwise(
        (1 - DECLARATION_TRUST) / F.size(global_votes)
    )
    matching_votes = F.greatest(F.col("declared_votes")[i] - page_vote, F.lit(0))
    likelihood = (matching_votes + PRIOR_PAGES * prior) / (
        global_votes[i] - page_vote + PRIOR_PAGES
    )
    return F.when(declared_lang.isNull(), 1.0).otherwise(likelihood)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and the index of its source text."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, texts.fill_null(space), space, space)
    data, offsets = translate_bytes(padded, ALPHABETIC_BYTE_TABLE)
    data = np.frombuffer(data, np.uint8).astype(np.uint32)
    is_letter = data[1:-1] != ord(" ")
    packed_trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[is_letter]
    # Fibonacci hashing: multiplying by 2^32 over the golden ratio mixes all three bytes into the high bits.
    hashes = packed_trigrams * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)
    return hashes.view(np.int32), owners(offsets)[1:-1][is_letter]
