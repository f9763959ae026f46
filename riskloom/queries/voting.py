"""Queries on the majority-vote ensemble, based on the latest logged prediction per model and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import voting
from riskloom.operators.voting import VOTERS
from riskloom.queries import sql_parts as sql
from riskloom.sources.tables import read_table

_LABELLED_VOTES_CTE = f"""{sql.VOTES_CTE}, outcomes AS (
    SELECT customer_id, min(target) AS target FROM model_scores WHERE target IN (0, 1)
    GROUP BY customer_id HAVING count(DISTINCT target) = 1
), judged AS (
    SELECT *, sum(vote) OVER (PARTITION BY customer_id) AS n_for FROM votes JOIN outcomes USING (customer_id)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 5
)"""


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def prediction_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest votes to one row per customer and one column per ensemble member, with null for missing votes."""
    votes = voting.latest_votes(_read_score_log(spark, data_dir))
    return votes.select("customer_id", *VOTERS, voting.votes_cast().alias("n_votes"))


PREDICTION_ALIGN_SQL = f"""
WITH {sql.VOTES_CTE}
SELECT customer_id, {", ".join(f"max(vote) FILTER (model = '{name}') AS {name}" for name in VOTERS)},
    count(*)::INTEGER AS n_votes
FROM votes GROUP BY customer_id
"""


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble prediction for each customer with all five votes: default if at least three are positive."""
    predictions = voting.with_majority(
        voting.latest_votes(_read_score_log(spark, data_dir))
    )
    return predictions.where("vote_mean IS NOT NULL").select(
        "customer_id", "vote_mean", "prediction"
    )


MAJORITY_VOTE_SQL = f"""
WITH {sql.VOTES_CTE}
SELECT customer_id, avg(vote) AS vote_mean, (vote_mean > 0.5)::DOUBLE AS prediction
FROM votes GROUP BY customer_id HAVING count(*) = 5
"""


def ensemble_vs_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classification metrics of the ensemble with those of each member.

    All models are evaluated on customers with five votes and an unambiguous label. ``n_overruled`` counts the
    customers for which a member disagreed with the majority.
    """
    return voting.compare_with_members(
        voting.vote_patterns(_read_score_log(spark, data_dir))
    )


ENSEMBLE_VS_MEMBERS_SQL = f"""
WITH {_LABELLED_VOTES_CTE}, decisions AS (
    SELECT customer_id, model, target, n_for, vote AS prediction FROM judged
    UNION
    SELECT customer_id, 'ensemble', target, n_for, (n_for >= 3)::DOUBLE FROM judged
)
SELECT model, {sql.CLASSIFICATION_METRICS}, count(*) FILTER (prediction <> (n_for >= 3)::DOUBLE) AS n_overruled
FROM decisions GROUP BY model
"""


def committee_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 31 non-empty subsets (committees) of the five members, to see whether the ensemble can be pruned.

    A committee predicts default only with a strict majority.
    """
    return voting.rate_committees(
        voting.vote_patterns(_read_score_log(spark, data_dir))
    ).drop("precision_0", "recall_0")


COMMITTEE_SEARCH_SQL = f"""
WITH {_LABELLED_VOTES_CTE}, decisions AS (
    SELECT string_agg(model, '+' ORDER BY model) AS committee, count(*)::INTEGER AS n_members, target,
        (avg(vote) > 0.5)::DOUBLE AS prediction
    FROM (SELECT *, unnest(range(1, 32)) AS seats FROM judged)
    WHERE (seats >> (list_position({sql.string_list_literal(VOTERS)}, model) - 1)) & 1 = 1
    GROUP BY customer_id, target, seats
)
SELECT committee, n_members, {sql.CONFUSION_COUNTS}, {sql.ACCURACY}, {sql.WEIGHTED_F1}
FROM decisions GROUP BY committee, n_members
"""


def vote_count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes by number of positive votes, to help choose a threshold other than three out of five.

    Returns one row for each count from 0 to 5, with the default rate at that count, and the precision and recall
    of using it as the minimum for a positive prediction.
    """
    return voting.outcomes_by_vote_count(
        voting.vote_patterns(_read_score_log(spark, data_dir))
    )


VOTE_COUNT_OUTCOMES_SQL = f"""
WITH {_LABELLED_VOTES_CTE}, customers AS (SELECT DISTINCT customer_id, target, n_for FROM judged)
SELECT n::INTEGER AS votes,
    count(*) FILTER (n_for = n) AS n_customers, count(*) FILTER (n_for = n AND target = 1) AS n_positive,
    coalesce(n_positive / nullif(n_customers, 0), 0) AS default_rate,
    count(*) FILTER (target = 1) AS tp, count(*) FILTER (target = 0) AS fp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1,
    coalesce(tp / nullif((SELECT sum(target) FROM customers), 0), 0) AS recall_1
FROM range(6) AS counts(n) LEFT JOIN customers ON n_for >= n GROUP BY n
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between the logged models. Models with correlated errors add little to an ensemble.

    Returns one row per model pair, computed over the customers that both models have scored.
    """
    return voting.pairwise_agreement(_read_score_log(spark, data_dir))


MODEL_AGREEMENT_SQL = f"""
WITH {_LABELLED_VOTES_CTE}
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_common, count(*) FILTER (a.vote = b.vote) AS n_agree,
    n_agree / n_common AS agreement, count(target) AS n_labelled,
    count(*) FILTER (a.vote <> target AND b.vote <> target) AS n_both_wrong
FROM ballots AS a JOIN ballots AS b USING (customer_id) LEFT JOIN outcomes USING (customer_id)
WHERE a.model < b.model GROUP BY a.model, b.model
"""
