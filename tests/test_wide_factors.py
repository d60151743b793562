"""Least squares with factors of many levels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.features import design_moments, learn_design
from quarry.operators.linear import fit_ols
from quarry.operators.moments import compute_moments


def test_moments_by_level_equal_those_of_dummy_columns(spark):
    rows = spark.range(500).select(
        (F.col("id") % 7 + F.rand(1)).alias("y"), F.rand(2).alias("x"), F.concat(F.lit("l"), F.col("id") % 5).alias("f"),
        F.when(F.col("id") % 11 > 0, F.concat(F.lit("m"), F.col("id") % 3)).alias("g"), F.lit("one").alias("h"))
    design = learn_design(rows, ["f", "x", "g", "h"], ["f", "g", "h"])
    found = design_moments(rows, design, ["y"])
    plain = compute_moments(rows.dropna(), {"y": F.col("y"), **design.columns()})
    order = [found.index(name) for name in plain.names]
    assert found.n == plain.n and len(found.names) == len(plain.names)
    assert np.allclose(found.mean[order], plain.mean) and np.allclose(found.comoment[np.ix_(order, order)], plain.comoment)


def test_a_factor_with_five_thousand_levels(spark):
    rows = spark.range(20_000).select(
        F.format_string("%04d", F.col("id") % 5000).alias("f"), F.rand(3).alias("x")).select("*", (3 * F.col("x") + F.col("f").cast("int")).alias("y"))
    design = learn_design(rows, ["f", "x"], ["f"])
    fit = fit_ols(design_moments(rows, design, ["y"]), "y", design.terms())
    assert len(fit.kept) == 5000
    assert fit.slopes["x"] == pytest.approx(3) and fit.slopes["f4999"] == pytest.approx(4999) and fit.intercept == pytest.approx(0, abs=1e-5)
