"""Score documents by cross-entropy difference (Moore and Lewis, 2010)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starledger.llm.frames import unique_column_name, with_result_columns
from starledger.llm.word_models import WordModels


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    background: DataFrame | None = None,
    order: int = 2,
) -> DataFrame:
    """Score each document's similarity to ``target`` relative to ``background``.

    Two n-gram models with the same vocabulary, order and smoothing are trained on all ``text`` of
    the two corpora; ``background`` defaults to ``docs``. The vocabulary includes every word,
    however rare. Returns the columns of ``docs`` except ``text``, plus:

    * ``n_tokens``: the number of words and punctuation runs in the text.
    * ``target_loss``, ``background_loss``: nats per predicted token, including end-of-text.
    * ``loss_difference``: target loss minus background loss; lower is closer to the target. Each
      model is biased toward its training texts, so use this for ranking and do not rely on its sign.

    Null or blank texts have no tokens and null losses. Duplicate rows are counted once per
    occurrence and get identical scores. An empty corpus gives a uniform model. Existing columns
    with the same names are overwritten.
    """
    corpora = [target, docs if background is None else background]
    likelihood_col = unique_column_name(docs, "likelihood")
    scored = WordModels.fit(corpora, order).log_probabilities(docs, likelihood_col)
    num_predictions = col(likelihood_col)["tokens"]
    log_likelihoods = col(likelihood_col)["sums"]
    target_loss, background_loss = (
        when(num_predictions > 1, -log_likelihoods[i] / num_predictions) for i in (0, 1)
    )
    return with_result_columns(
        scored,
        n_tokens=num_predictions - 1,
        target_loss=target_loss,
        background_loss=background_loss,
        loss_difference=target_loss - background_loss,
    ).drop(likelihood_col)
