"""Quality filter that keeps documents whose perplexity is typical of trusted text in their language.

Noise has much higher perplexity than prose, while repetitive text and boilerplate have much lower,
so there is both an upper and a lower threshold. The thresholds are tail quantiles of the trusted
documents. Corpus quantiles would reject a fixed fraction of the corpus however clean it is.

The lower threshold applies to unigram perplexity. A good text with a near-duplicate in the training
data is as predictable as repetitive text, but only when word order is taken into account.

Scrambled text has no higher perplexity than many good short texts, but context does not help to
predict it. The *disorder* score is the amount by which the log ratio of a text's two perplexities
exceeds that of most trusted texts. It is scaled by the square root of the text length, because a
mean over fewer words has higher variance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    grouping,
    lit,
    percentile_approx,
)

from pageloom.llm.corpus import Corpus
from pageloom.llm.quality.kneser_ney import ORDER, compute_perplexities
from pageloom.llm.workspace import settle, workspace
from pageloom.operators.joins import skew_join

QUANTILES = (0.005, 0.995)
# Fraction of trusted texts with a disorder score of zero or less.
WORD_ORDER_THRESHOLD = 0.9


def classify_quality(
    docs: DataFrame | Corpus,
    trusted_df: DataFrame,
    order: int = ORDER,
    quantiles: tuple[float, float] = QUANTILES,
) -> DataFrame:
    """Return each ``doc_id`` with ``lang``, ``n_words``, three metrics, thresholds and ``keep``.

    ``least_perplexity`` is the lower bound on ``word_perplexity``. ``most_perplexity`` and
    ``most_disorder`` are the upper bounds on ``perplexity`` and ``disorder``.

    ``trusted_df`` lists the training documents by ``doc_id``. Duplicates count once in the
    quantiles, and thresholds are inclusive. Null or blank texts are always rejected, and texts are
    never truncated. A language with no trusted text falls back to the global thresholds across all
    languages, as does a null or missing ``lang``. With no trusted text at all, no thresholds apply.
    Null and duplicate ids are handled as in ``Corpus.of``, other columns are ignored, and empty
    input produces an empty result.
    """
    corpus, (lower_quantile, upper_quantile) = Corpus.of(docs), quantiles
    lang_expr = "lang" if "lang" in corpus.rows.columns else "string(NULL) AS lang"
    with workspace(corpus.rows.sparkSession) as persist_result:
        scores_df = compute_perplexities(corpus, trusted_df, order)
        scores_df = _with_quantiles(
            scores_df.join(
                corpus.rows.selectExpr("doc_id", lang_expr), "doc_id"
            ).selectExpr("*", "ln(perplexity / word_perplexity) AS ratio"),
            trusted_df,
            least_perplexity=("word_perplexity", lower_quantile, 0.0),
            most_perplexity=("perplexity", upper_quantile, math.inf),
            usual_ratio=("ratio", WORD_ORDER_THRESHOLD, 0.0),
        )
        scores_df = scores_df.selectExpr(
            "*", "(ratio - usual_ratio) * sqrt(n_words + 1) AS disorder"
        )
        scores_df = _with_quantiles(
            scores_df, trusted_df, most_disorder=("disorder", upper_quantile, math.inf)
        )
        return persist_result(
            scores_df.selectExpr(
                "doc_id",
                "lang",
                "n_words",
                "perplexity",
                "word_perplexity",
                "disorder",
                "least_perplexity",
                "most_perplexity",
                "most_disorder",
                "n_words > 0 AND word_perplexity >= least_perplexity"
                " AND perplexity <= most_perplexity AND disorder <= most_disorder AS keep",
            )
        )


def _with_quantiles(
    scores_df: DataFrame,
    trusted_df: DataFrame,
    **quantile_specs: tuple[str, float, float],
) -> DataFrame:
    """Add per-language quantiles of the trusted texts, each given as (metric, quantile, default)."""
    scores_df = settle(scores_df)
    trusted_scores_df = scores_df.filter("n_words > 0").join(
        trusted_df.select("doc_id"), "doc_id", "left_semi"
    )
    metrics, quantiles, defaults = zip(*quantile_specs.values())
    thresholds = array(
        *(percentile_approx(*pair, 100_000) for pair in zip(metrics, quantiles))
    )
    thresholds_df = settle(
        trusted_scores_df.drop("doc_id")
        .distinct()
        .rollup("lang")
        .agg(
            thresholds.alias("usual"),
            count("*").alias("texts"),
            grouping("lang").alias("pooled"),
        )
    )
    global_row = thresholds_df.filter("pooled = 1 AND texts > 0").first()
    per_language_df = thresholds_df.filter("lang IS NOT NULL").select("lang", "usual")
    thresholds = coalesce(
        "usual", lit(global_row.usual if global_row else list(defaults))
    )
    return skew_join(scores_df, per_language_df, "lang", "left").select(
        *scores_df.columns,
        *(thresholds[i].alias(name) for i, name in enumerate(quantile_specs)),
    )
