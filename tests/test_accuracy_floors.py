"""Check that each trainer reaches a minimum holdout ROC AUC on the largest sample dataset."""

import pytest

from tests.support import compute_holdout_auc
from vitalspark.plans import learning, streams


@pytest.mark.parametrize(
    "query",
    [
        learning.random_forest_model,
        learning.boosted_trees_model,
        streams.stream_retrain_on_upload,
    ],
)
def test_holdout_auc_meets_threshold(spark, large_dir, query):
    assert compute_holdout_auc(query(spark, large_dir)) >= 0.75
