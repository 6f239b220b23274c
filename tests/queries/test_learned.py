"""Test that ML queries cover exactly the expected rows and are accurate on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelpulse.plans.registry import build_sql
from tests.helpers import assert_same_rows, to_multiset

WITH_ALL_DATASETS = pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
WITH_SAMPLE_DATASET = pytest.mark.parametrize("dataset", ["sample"])

INTERACTIONS_SUBQUERY = f"({build_sql('archived_interactions')})"
COMMENTS_SUBQUERY = f"({build_sql('archived_comments')})"
CUTOFF_TIMESTAMP_SQL = "TIMESTAMPTZ '2025-03-13 00:00:00+00'"


def compute_roc_auc(scores, labels):
    positive, negative = (
        np.asarray(scores)[np.asarray(labels, bool) == label] for label in (True, False)
    )
    return np.mean(np.sign(positive[:, None] - negative) / 2 + 0.5)


@WITH_ALL_DATASETS
@pytest.mark.parametrize("query", ["toxicity_classifier"])
def test_classifier_scores_every_held_out_review_by_text(result, sql):
    held_out_reviews = sql(
        f"""SELECT review_id, is_toxic, toxic, comment_text
            FROM comment_reviews JOIN ({build_sql("text_scores")}) USING (comment_text) WHERE reviewed_at >= {CUTOFF_TIMESTAMP_SQL}"""
    )
    assert_same_rows(
        result.select(["review_id", "is_toxic", "keyword_toxic"]),
        held_out_reviews.drop("comment_text"),
    )
    predictions = result.to_pandas().merge(held_out_reviews.to_pandas(), on="review_id")
    assert predictions.toxicity_probability.between(0, 1).all()
    assert (
        predictions.predicted_toxic == (predictions.toxicity_probability > 0.5)
    ).all()
    assert (
        predictions.groupby("comment_text").toxicity_probability.nunique() == 1
    ).all()


@WITH_SAMPLE_DATASET
@pytest.mark.parametrize("query", ["toxicity_classifier"])
def test_classifier_outperforms_keyword_baseline_on_held_out_reviews(result):
    predictions = result.drop_null().to_pandas()
    assert (
        compute_roc_auc(predictions.toxicity_probability, predictions.is_toxic) >= 0.85
    )
    assert (predictions.predicted_toxic == predictions.is_toxic).mean() > max(
        0.9, (predictions.keyword_toxic == predictions.is_toxic).mean()
    )


@WITH_ALL_DATASETS
@pytest.mark.parametrize("query", ["model_toxicity_stream"])
def test_model_stream_reports_every_window(result, sql):
    windows_sql = f"SELECT post_id, time_bucket(INTERVAL 5 MINUTE, publish_time), count(*) FROM {COMMENTS_SUBQUERY} GROUP BY ALL"
    assert_same_rows(
        result.select(["post_id", "bucket_start", "total_comments"]), sql(windows_sql)
    )
    windows = result.to_pandas()
    assert (
        windows.toxicity_ratio == windows.toxic_comments / windows.total_comments
    ).all()
    assert (windows.flagged == (windows.toxicity_ratio > 0.3)).all()


@WITH_SAMPLE_DATASET
@pytest.mark.parametrize("query", ["model_toxicity_stream"])
def test_model_stream_agrees_with_held_out_labels(result, sql):
    labels = sql(
        f"""SELECT post_id, time_bucket(INTERVAL 5 MINUTE, publish_time), is_toxic
            FROM {COMMENTS_SUBQUERY} JOIN comment_reviews USING (event_id)
            WHERE is_toxic IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY event_id) = 1 AND reviewed_at >= {CUTOFF_TIMESTAMP_SQL}"""
    )
    single_comment_flags = {
        (post, start): flagged
        for post, start, total, *_, flagged in to_multiset(result)
        if total == 1
    }
    assert (
        np.mean(
            [
                single_comment_flags[post, start] == toxic
                for post, start, toxic in to_multiset(labels)
                if (post, start) in single_comment_flags
            ]
        )
        >= 0.9
    )


@WITH_ALL_DATASETS
@pytest.mark.parametrize("query", ["buzz_response_model"])
def test_response_model_scores_every_held_out_alert(result, sql):
    alerts_sql = f"""SELECT viewer_id, reel_id, alert_ms, responded FROM ({build_sql("first_alert_outcomes")})
                 WHERE NOT already_seen AND alert_ms >= epoch_ms({CUTOFF_TIMESTAMP_SQL})"""
    assert_same_rows(result.drop("response_probability"), sql(alerts_sql))
    assert result.to_pandas().response_probability.between(0, 1).all()


@WITH_SAMPLE_DATASET
@pytest.mark.parametrize("query", ["buzz_response_model"])
def test_response_model_meets_auc_and_calibration_targets(result):
    predictions = result.to_pandas()
    assert (
        compute_roc_auc(predictions.response_probability, predictions.responded) >= 0.58
    )
    assert predictions.response_probability.mean() == pytest.approx(
        predictions.responded.mean(), abs=0.05
    )


def histories(sql):
    """Return each user's training reels, and the held-out last reel of each user with at least three."""
    first_interactions = sql(
        f"SELECT min(event_timestamp), reel_id, actor_id FROM {INTERACTIONS_SUBQUERY} WHERE quality GROUP BY ALL"
    )
    reels_by_user = defaultdict(list)
    for _, reel, user in sorted(to_multiset(first_interactions)):
        reels_by_user[user].append(reel)
    return reels_by_user, {
        user: history.pop()
        for user, history in reels_by_user.items()
        if len(history) >= 3
    }


@WITH_ALL_DATASETS
@pytest.mark.parametrize("query", ["reel_recommendations"])
def test_recommendations_are_complete_rankings_of_unseen_reels(result, sql):
    reels_by_user, held_out = histories(sql)
    training_reels = {reel for history in reels_by_user.values() for reel in history}
    recommendations = defaultdict(list)
    for row in result.sort_by("reel_rank").to_pylist():
        assert row["held_out_reel"] == held_out[row["user_id"]]
        recommendations[row["user_id"]].append(row)
    for user in held_out:
        unseen_reels, rows = (
            training_reels - set(reels_by_user[user]),
            recommendations[user],
        )
        assert [row["reel_rank"] for row in rows] == list(
            range(1, min(10, len(unseen_reels)) + 1)
        )
        assert len({row["reel_id"] for row in rows} & unseen_reels) == len(rows)
        scores = [row["score"] for row in rows]
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


@WITH_SAMPLE_DATASET
@pytest.mark.parametrize("query", ["reel_recommendations"])
def test_recommendations_outperform_popularity_baseline(result, sql):
    reels_by_user, held_out = histories(sql)
    popularity = Counter(reel for history in reels_by_user.values() for reel in history)
    ranked_reels = sorted(popularity, key=lambda reel: (-popularity[reel], reel))
    baseline_hits = sum(
        held_out_reel
        in [reel for reel in ranked_reels if reel not in reels_by_user[user]][:10]
        for user, held_out_reel in held_out.items()
    )
    assert (
        sum(row["reel_id"] == row["held_out_reel"] for row in result.to_pylist())
        > baseline_hits
    )


@WITH_ALL_DATASETS
@pytest.mark.parametrize("query", ["user_segments"])
def test_segments_cover_every_user_with_expected_features(result, sql):
    features_sql = f"""SELECT actor_id, ln(count(*)), avg(quality::INT), avg((event_type = 'comment')::INT),
                        avg(ln(1 + greatest(watch_time_ms, 0)))
                 FROM {INTERACTIONS_SUBQUERY} GROUP BY actor_id"""
    assert_same_rows(result.drop("segment"), sql(features_sql))
    assert set(result["segment"].to_pylist()) == set(range(min(6, result.num_rows)))


@WITH_SAMPLE_DATASET
@pytest.mark.parametrize("query", ["user_segments"])
def test_segments_have_low_within_cluster_variance(result):
    features, segments = (
        result.drop(["actor_id", "segment"]).to_pandas().to_numpy(),
        result["segment"].to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()


@WITH_ALL_DATASETS
@pytest.mark.parametrize("query", ["friend_communities"])
def test_communities_partition_graph_with_high_modularity(dataset, result, sql):
    edges = {frozenset(edge) for edge in to_multiset(sql(build_sql("distinct_edges")))}
    degrees = Counter(user for edge in edges for user in edge)
    assert_same_rows(result.select(["user_id", "links"]), degrees.items())

    component_by_user = {
        user: component
        for user, component, _ in to_multiset(sql(build_sql("friend_components")))
    }
    communities = defaultdict(set)
    for user, _, community_id, size in to_multiset(result):
        communities[community_id, size].add(user)
    for (community_id, size), users in communities.items():
        assert (community_id, size, 1) == (
            min(users),
            len(users),
            len({component_by_user[user] for user in users}),
        )

    internal_edge_count = sum(
        edge <= users for users in communities.values() for edge in edges
    )
    volumes = [sum(degrees[user] for user in users) for users in communities.values()]
    if dataset == "sample":
        assert (
            internal_edge_count / len(edges)
            - sum((volume / (2 * len(edges))) ** 2 for volume in volumes)
            >= 0.55
        )
