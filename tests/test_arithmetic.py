import math

import numpy as np
from pyspark.sql.functions import col

from formcheck.functions.arithmetic import divide, percentage, yearly_change
from tests.results import as_multiset

INF, NAN = math.inf, math.nan


def evaluate(spark, function, cases):
    df = spark.createDataFrame([case[:2] for case in cases], "a double, b double")
    return df.select("a", "b", function(col("a"), col("b"))).collect()


def test_division_by_zero_returns_inf_or_nan(spark):
    cases = [
        (3.0, 2.0, 1.5),
        (3.0, 0.0, INF),
        (-3.0, 0.0, -INF),
        (3.0, -0.0, INF),
        (0.0, 0.0, NAN),
        (None, 0.0, None),
        (1.0, None, None),
    ]
    assert as_multiset(evaluate(spark, divide, cases)) == as_multiset(cases)


def test_yearly_change_is_null_when_undefined(spark):
    cases = [
        (5.0, 4.0, 0.25),
        (5.0, -4.0, 2.25),
        (-0.4, 0.0, 0.4),
        (INF, 4.0, INF),
        (4.0, INF, None),
        (NAN, 0.0, None),
        (4.0, NAN, None),
    ]
    assert as_multiset(evaluate(spark, yearly_change, cases)) == as_multiset(cases)


def test_percentage_rounding_matches_numpy(spark):
    cases = [(float(n), 800.0, float(np.round(n / 800 * 100, 2))) for n in range(800)]
    cases.append((0.0, 0.0, None))
    assert as_multiset(evaluate(spark, percentage, cases)) == as_multiset(cases)
