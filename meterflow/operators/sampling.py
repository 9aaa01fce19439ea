"""Random samples of staged trips for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame

AUDIT_FRACTION = 0.01
AUDIT_SEED = 20240501


def audit_sample(staged: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED) -> DataFrame:
    """Each staged row kept independently with probability ``fraction``.

    Bernoulli sampling runs inside each task with a generator seeded from
    ``seed`` and the partition number, so the draw is repeatable for a fixed
    seed and input layout, a retried task draws the same rows, and repeated
    rows are drawn independently of one another.
    """
    return staged.sample(withReplacement=False, fraction=fraction, seed=seed)
