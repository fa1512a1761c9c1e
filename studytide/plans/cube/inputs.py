"""Input sources for cube jobs. Each returns learner engagement series with their ``copies`` weights."""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from studytide.plans.activity.hierarchy import learners_only
from studytide.plans.activity.metrics import MetricRequest, engagement_series
from studytide.plans.activity.reports import build_learner_space_series
from studytide.plans.discussions.threads import derive_comment_counters
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas


class Source(NamedTuple):
    series: Callable[[Replicas, MetricRequest], DataFrame]
    only_level: str | None = None


def from_feed(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Build learner series using comment counts from the daily feed."""
    return engagement_series(learners_only(replicas, request.count_once), request)


def from_feed_unweighted(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Build series from the feed without comment or learner fan-out from the enrolment and role joins."""
    return from_feed(replicas, replace(request, count_once=True))


def from_posts(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Build learner series using comment counts derived from the raw posts."""
    return from_feed(
        replicas.replace(
            cubo_comentarios=materialize(derive_comment_counters(replicas), "counters")
        ),
        request,
    )


def from_whole_spaces(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Build space-level series that count each feed row once, including activity on the space's wall."""
    return build_learner_space_series(learners_only(replicas), request)


SOURCES = {
    "feed": Source(from_feed),
    "posts": Source(from_posts),
    "counted_once": Source(from_whole_spaces, only_level="SPA"),
    "engagement_once": Source(from_feed_unweighted),
    "engagement": Source(
        from_feed
    ),  # Legacy alias for "feed", used by older job tables
}
