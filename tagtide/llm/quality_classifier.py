"""Document quality scoring that combines a text classifier with hierarchical site priors.

A logistic regression on text statistics gives each document a likelihood ratio. The fraction
of good documents is modelled as a Beta variable per host, centred on the corpus, and another per
path, centred on its host. The prior strength at each level is estimated from the corpus by the
method of moments, so a site with few documents is shrunk toward the global prior.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    sqrt,
    try_parse_url,
)

from tagtide.llm.documents import doc_id, text_or_empty
from tagtide.llm.learning import (
    bounded_sample,
    fit_logistic,
    get_valid_labels,
    linear_predictor,
    sigmoid,
)
from tagtide.llm.text_counts import text_counts, text_ratios
from tagtide.operators.joins import LookupTable, deterministic_salt, salted_join
from tagtide.runtime import materialize

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)

_L2_PENALTY = 0.01


def url_host(url: Column) -> Column:
    """Extract the lowercase URL host without a leading ``www.``, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for top-level pages."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score every input row, given ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

    The regression is fitted on at most ``max_training_rows`` labelled documents. Site statistics
    cover all documents, using the label where available and the predicted probability otherwise.

    Returns ``doc_id``, ``text_score`` (the regression alone), ``host_prior`` (the host's posterior
    mean excluding the document's path), ``site_prior`` (the path's posterior mean excluding the
    document), ``score`` and ``kept`` (a score of 0.5 or more). These leave-one-out priors avoid
    double-counting evidence. A null host or path is treated as a regular site, and duplicate rows
    are each counted. If there are no labels, every score is 0.5.
    """
    labels = get_valid_labels(labels, "quality")
    text_stats = docs.select(
        doc_id(),
        array(host.cast("string")).alias("host"),
        array(host.cast("string"), path.cast("string")).alias("site"),
        inline(array(text_counts(text_or_empty()))),
    )
    text_stats = materialize(text_stats, "text-counts").join(labels, "doc_id", "left")
    log_odds, base_rate = _fit_text_model(text_stats, max_training_rows)
    scored = text_stats.select(
        "doc_id",
        "host",
        "site",
        log_odds.alias("log_odds"),
        coalesce("label", sigmoid(log_odds)).alias("good"),
    )
    scored = materialize(scored, "text-scores")

    site_stats, strength = _compute_site_stats(scored)
    joined = LookupTable(site_stats, ["site"]).attach(
        scored, deterministic_salt("doc_id")
    )
    site_prior = _posterior_mean(
        col("n_good") - col("good"), col("n") - 1, "host_prior", strength
    )
    score = sigmoid(col("log_odds") - _logit(lit(base_rate)) + _logit(site_prior))
    return joined.select(
        "doc_id",
        sigmoid(col("log_odds")).alias("text_score"),
        "host_prior",
        site_prior.alias("site_prior"),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


def _fit_text_model(text_stats: DataFrame, max_rows: int) -> tuple[Column, float]:
    """Fit the regression and return its log-odds column and the smoothed training base rate."""
    log_ratios = [log1p(ratio) for ratio in text_ratios().values()]
    features = [*log_ratios, *map(sqrt, log_ratios), 1 / sqrt(col("n_words") + 1)]
    labelled = text_stats.filter(col("label").isNotNull()).select(
        "doc_id",
        "label",
        *(feature.alias(f"x{n}") for n, feature in enumerate(features)),
    )
    sample = bounded_sample(labelled, max_rows).drop("doc_id").toArrow()
    targets, *columns = (column.to_numpy() for column in sample.columns)
    weights = fit_logistic(np.column_stack(columns), targets, _L2_PENALTY)
    return linear_predictor(weights, features), float(targets.sum() + 1) / (
        len(targets) + 2
    )


def _compute_site_stats(scored: DataFrame) -> tuple[DataFrame, float]:
    """Return ``n``, ``n_good`` and ``host_prior`` per ``site``, along with the prior strength."""
    site_stats = scored.groupBy("host", "site").agg(
        count("*").alias("n"),
        F.sum("good").alias("n_good"),
        F.sum(col("good") ** 2).alias("document_squares"),
    )
    site_stats = materialize(site_stats, "sites")
    host_stats = site_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"),
        F.sum("n_good").alias("host_good"),
        count("*").alias("n_sites"),
        F.sum("document_squares").alias("document_squares"),
        F.sum(col("n_good") ** 2 / col("n")).alias("site_squares"),
        F.sum(col("n") ** 2).alias("size_squares"),
    )
    host_stats = materialize(host_stats, "hosts")
    global_rate, host_strength, site_strength = _estimate_hyperparameters(host_stats)

    other_site_counts = col("host_good") - col("n_good"), col("host_n") - col("n")
    host_prior = _posterior_mean(
        *other_site_counts, lit(global_rate), host_strength
    ).alias("host_prior")
    joined = salted_join(site_stats, host_stats, ["host"], deterministic_salt("site"))
    return (
        materialize(joined.select("site", "n", "n_good", host_prior), "priors"),
        site_strength,
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and site prior strengths using nested ANOVA."""
    host_size = col("host_n")
    sums = host_stats.agg(
        count("*").alias("hosts"),
        F.sum("n_sites").alias("sites"),
        F.sum(host_size).alias("n"),
        F.sum("host_good").alias("good"),
        F.sum("document_squares").alias("by_document"),
        F.sum("site_squares").alias("by_site"),
        F.sum(col("host_good") ** 2 / host_size).alias("by_host"),
        F.sum(col("size_squares") / host_size).alias("sizes_in_host"),
        F.sum("size_squares").alias("site_sizes"),
        F.sum(host_size**2).alias("host_sizes"),
    ).first()
    if not sums.hosts:
        return 0.5, PRIOR_STRENGTH_RANGE[1], PRIOR_STRENGTH_RANGE[1]

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0.0) / weight if weight > 0.5 else 0.0

    residual_variance = estimate_variance(
        sums.by_document - sums.by_site, sums.n - sums.sites
    )
    site_variance = estimate_variance(
        sums.by_site - sums.by_host - (sums.sites - sums.hosts) * residual_variance,
        sums.n - sums.sizes_in_host,
    )
    explained = (sums.hosts - 1) * residual_variance
    explained += (sums.sizes_in_host - sums.site_sizes / sums.n) * site_variance
    host_variance = estimate_variance(
        sums.by_host - sums.good**2 / sums.n - explained,
        sums.n - sums.host_sizes / sums.n,
    )
    rate = (sums.good + 1) / (sums.n + 2)

    def to_strength(variance: float, max_variance: float) -> float:
        return float(
            np.clip(
                max_variance / variance - 1 if variance else np.inf,
                *PRIOR_STRENGTH_RANGE,
            )
        )

    max_variance = rate * (1 - rate)
    return (
        rate,
        to_strength(host_variance, max_variance),
        to_strength(site_variance, max_variance - host_variance),
    )


def _posterior_mean(
    n_good: Column, n: Column, prior: Column | str, strength: float
) -> Column:
    """Return the Beta posterior mean for the given prior mean and strength."""
    prior = col(prior) if isinstance(prior, str) else prior
    return (n_good + strength * prior) / (n + strength)


def _logit(probability: Column) -> Column:
    probability = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(probability / (1 - probability))
