"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language) x P(declared language | language) x P(language | host)

Only the first factor needs labelled data. The other two are estimated from the input by summing the pages' text-only
language probabilities (votes). Priors are smoothed hierarchically: host towards domain, domain towards suffix, and
suffix towards the whole crawl. All sums are leave-one-out, so a page's own text isn't double-counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from fleetlens.llm.documents import ALL_COLUMNS, unwrap_row
from fleetlens.llm.expressions import let
from fleetlens.llm.storage import materialise
from fleetlens.llm.trigram_model import TrigramModel
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import with_columns_once

UNDETERMINED = "und"

# Ordered from least to most specific.
_SITE_LEVELS = ("suffix", "domain", "host")

# Prior probability that a page's declared language is correct.
_DECLARATION_TRUST = 0.9

_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"\A\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# A top-level domain, or a common country-code second-level domain such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)"


def identify_languages(
    pages: DataFrame,
    model: TrigramModel,
    passthrough_cols: Sequence[str] = ALL_COLUMNS,
    smoothing: float = 5.0,
) -> DataFrame:
    """Predict each page's language from its `url` and `html`, returning `passthrough_cols`, `lang` and `confidence`.

    The underlying signals are returned as `text_lang`, `declared_lang` and `host`. `smoothing` is the weight of the
    parent prior, as a pseudocount of pages. Ties are broken alphabetically.

    Missing signals are ignored: a page with null or empty HTML is classified by its URL, one without a valid URL by
    its content, and one with neither by the crawl-wide prior. Long pages are not truncated, and duplicate rows each
    count. If the model has no languages, every page is labelled 'und'. Output columns overwrite input columns of the
    same name, and empty input produces empty output.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    languages = model.languages or [UNDETERMINED]
    signals = materialise(_extract_language_signals(pages, model, passthrough_cols))
    vote_sums = array(
        *(zeroifnull(F.sum(col("vote")[index])) for index in range(len(languages)))
    )

    df = signals
    for key in ("declared_lang", *_SITE_LEVELS):
        group_votes = (
            signals.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(vote_sums.alias(f"{key}_votes"))
        )
        df = Lookup(group_votes, [key]).join(df, "left")
    global_votes, all_declared_votes = (
        lit(subset.agg(vote_sums).first()[0])
        for subset in (signals, signals.dropna(subset="declared_lang"))
    )

    prior = lit([1 / len(languages)] * len(languages))
    for votes in (global_votes, *(col(f"{level}_votes") for level in _SITE_LEVELS)):
        prior = _smooth_votes(_leave_one_out_votes(votes), prior, smoothing)
    declaration_likelihoods = _declaration_likelihoods(
        languages, all_declared_votes, smoothing
    )
    context_scores = zip_with(
        prior,
        declaration_likelihoods,
        lambda p_site, p_declared: log(p_site * p_declared),
    )
    df = with_columns_once(
        df,
        {
            "posterior": _softmax(
                zip_with("text_scores", context_scores, lambda a, b: a + b)
            )
        },
    )
    return unwrap_row(
        df,
        lang=_most_likely_language(languages, col("posterior")),
        confidence=array_max("posterior"),
        text_lang=when(
            array_max("vote") > 0, _most_likely_language(languages, col("vote"))
        ),
        declared_lang=col("declared_lang"),
        host=col("host"),
    )


def _extract_language_signals(
    pages: DataFrame, model: TrigramModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract each page's `text_scores`, declared language, site levels and text-only `vote` (zeros without text)."""

    def extract(text: Column | str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))

    scores = model.log_likelihoods(
        pages.sparkSession, regexp_replace("html", _NON_CONTENT_PATTERN, " ")
    )
    parsed = pages.select(
        struct(*passthrough_cols).alias("row"),
        (scores if model.languages else lit([0.0])).alias("text_scores"),
        coalesce(
            *(extract("html", pattern) for pattern in _LANG_DECLARATION_PATTERNS)
        ).alias("declared_lang"),
        extract("url", _HOST_PATTERN).alias("host"),
    )
    has_text = array_min("text_scores") < 0
    return parsed.withColumns(
        {
            "domain": extract("host", rf"(?:\A|\.)([^.]+\.{_SUFFIX_PATTERN})\z"),
            "suffix": extract("host", rf"\.({_SUFFIX_PATTERN})\z"),
            "vote": when(has_text, _softmax(col("text_scores"))).otherwise(
                col("text_scores")
            ),
        }
    )


def _leave_one_out_votes(votes: Column) -> Column:
    """Subtract a page's own vote from its group's totals. Return zeros if the page has no group."""
    return zip_with(
        coalesce(votes, "vote"),
        "vote",
        lambda total, vote: greatest(total - vote, lit(0.0)),
    )


def _smooth_votes(votes: Column, prior: Column, smoothing: float) -> Column:
    return _normalise(
        zip_with(
            votes, prior, lambda observed, expected: observed + smoothing * expected
        )
    )


def _declaration_likelihoods(
    languages: list[str], all_declared_votes: Column, smoothing: float
) -> Column:
    """Estimate P(declared language | language) from pages with a declaration. Return ones if this page has none."""
    declared = col("declared_lang")
    p_correct = _DECLARATION_TRUST
    p_incorrect = (1 - _DECLARATION_TRUST) / len(languages)
    prior = transform(
        lit(languages),
        lambda lang: when(lang == declared, p_correct).otherwise(p_incorrect),
    )
    counts = zip_with(
        _leave_one_out_votes(col("declared_lang_votes")),
        prior,
        lambda n, p: n + smoothing * p,
    )
    likelihoods = zip_with(
        counts,
        _leave_one_out_votes(all_declared_votes),
        lambda n, total: n / (total + smoothing),
    )
    return when(declared.isNotNull(), likelihoods).otherwise(
        lit([1.0] * len(languages))
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def exp_shifted(log_scores: Column) -> Column:
        return let(
            array_max(log_scores),
            lambda max_score: transform(log_scores, lambda x: exp(x - max_score)),
        )

    return _normalise(let(scores, exp_shifted))


def _most_likely_language(languages: list[str], probabilities: Column) -> Column:
    return element_at(
        lit(languages),
        array_position(probabilities, array_max(probabilities)).cast("int"),
    )
