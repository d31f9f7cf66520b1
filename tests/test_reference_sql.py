"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from meteoframe.plans import (
     feed, questions,
)
from tests.conftest import canonical, duck_over


def test_flagship_on_medium_tables(spark, medium_dir):
    got = questions.city_largest_warming(spark, medium_dir).collect()
    expected = duck_over(medium_dir).execute(questions.CITY_LARGEST_WARMING_SQL).fetchall()
    assert canonical(got) == canonical(expected)
