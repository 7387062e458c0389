import os

import pytest

from quantloom.llm.byte_pairs import load_vocabulary
from tests.llm.corpus import get_executed_plan


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the rank files.")
    return load_vocabulary()


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))

    def checkpoint_spy(df, original_checkpoint=df_class.checkpoint):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans
