"""Find a plan function by query name across the plan modules."""

from basketflow.plans import ( clusters, customers, forecast_models, lifecycle,
                              orders, ranking, recommend, reviews, sentiment)
from basketflow.streaming import recommendations, reviews as stream_reviews

MODULES = [orders, recommend, reviews, customers, clusters,
           forecast_models, lifecycle, sentiment, ranking, stream_reviews, recommendations]


def plan_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
