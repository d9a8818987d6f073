"""Shards minimize duplication without changing the trained model."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from tastegrid.operators import shards
from tastegrid.plans.inputs import InputTables
from tastegrid.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from tastegrid.settings import TrainingSettings
from tests.helpers import session_settings

SMALL_TRAINING_SETTINGS = TrainingSettings(
    hidden_dim=16, embed_dim=8, epochs=2, batch_size=64, workers=2
)
SMALL_BLOCK_CONF = {BLOCK_ROWS_KEY: 4}


@pytest.fixture(scope="module")
def prepared(spark, awkward_data):
    return InputTables(spark, awkward_data).training_data(review_ids=True)


def count_packed_bytes(examples) -> int:
    return examples.shards(1).frame.selectExpr("sum(octet_length(arrays))").first()[0]


def test_labelled_rows_reuse_user_join_across_epochs(spark, prepared):
    examples = prepared.labelled_rows(SMALL_TRAINING_SETTINGS)
    with session_settings(spark, {BROADCAST_BYTES_KEY: 0}):
        with patch.object(
            shards, "named_vectors", wraps=shards.named_vectors
        ) as join_spy:
            epoch_shards = [
                sorted(examples.shards(epoch).frame.collect()) for epoch in (1, 2)
            ]
        assert [call.args[2] for call in join_spy.call_args_list] == [
            ["business_id"],
            ["business_id"],
        ]
        uncached_examples = replace(examples, fixed_rows=None)
        assert epoch_shards == [
            sorted(uncached_examples.shards(epoch).frame.collect()) for epoch in (1, 2)
        ]
