"""Tests for corpus count aggregation, checked against a local NumPy sum."""

from __future__ import annotations

import numpy as np
import pytest

from tillhouse.llm.common.counts import BLOCK_CELLS, aggregate_counts
from tillhouse.operators.frames import create_local_dataframe


def compute_counts(spark, rows: list[tuple[int, int]], num_cells: int) -> list[int]:
    def extract_counts(batches):
        return (
            (batch["cell"].to_numpy(), batch["amount"].to_numpy()) for batch in batches
        )

    return aggregate_counts(
        create_local_dataframe(spark, rows, "cell long, amount long").repartition(5),
        extract_counts,
        num_cells,
    ).tolist()


def test_sums_are_exact_when_totals_exceed_partial_count_dtype(spark):
    amounts = [1, 2**8 - 1, 2**16 - 1, 2**32 - 1, 2**57 + 1]
    num_cells = 6 * BLOCK_CELLS + 3
    rows = [
        *(
            (block * BLOCK_CELLS + block, amount)
            for block, amount in enumerate(amounts)
        ),
        (num_cells - 1, 7),
    ] * 5
    expected = np.zeros(num_cells, np.int64)
    np.add.at(expected, *np.array(rows).T)
    assert compute_counts(spark, rows, num_cells) == expected.tolist()


@pytest.mark.parametrize("cells", [0, 3])
def test_empty_input_returns_zero_counts(spark, cells):
    assert compute_counts(spark, [], cells) == [0] * cells
