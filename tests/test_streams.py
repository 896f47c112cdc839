"""Streaming jobs equal their batch counterparts, also after a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from demandlab.plans import images as plan
from demandlab.sources import tables
from demandlab.streaming import frames as fr
from demandlab.streaming import sales as st


def _split_into_files(df, folder, parts):
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))


def test_weekly_totals_stream_with_restart(spark, odd):
    sales = tables.actual_sales(spark, odd)
    scratch = tempfile.mkdtemp(prefix="sales-stream-")
    staged = os.path.join(scratch, "staged")
    home = os.path.join(scratch, "home")
    src = os.path.join(staged, "*", "*")
    _split_into_files(sales.where("yearweek < 201520"), os.path.join(staged, "a"), 2)
    st.run_weekly_totals(spark, src, home).collect()
    _split_into_files(sales.where("NOT (yearweek < 201520)"), os.path.join(staged, "b"), 3)
    total = st.run_weekly_totals(spark, src, home)
    expected = st.weekly_totals(sales)
    assert total.exceptAll(expected).count() == 0 and expected.exceptAll(total).count() == 0
    again = st.run_weekly_totals(spark, src, home)
    assert again.exceptAll(expected).count() == 0


def test_frame_scoring_stream_equals_batch(spark, sf001):
    plan.digit_classifier_training(spark, sf001)
    model = PipelineModel.load(plan.model_path(spark))
    files = tables.read_table(spark, sf001, "image_files")
    scratch = tempfile.mkdtemp(prefix="frames-")
    src = os.path.join(scratch, "src")
    files.write.parquet(os.path.join(src, "p0"))
    home = os.path.join(scratch, "home")
    streamed = fr.run_scoring(spark, os.path.join(src, "*"), model, home)
    batch = fr.score_frames(files.where(F.col("path").startswith("frames/")), model).select(
        "file_id", "path", "captured_at", "predicted", "probability")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    again = fr.run_scoring(spark, os.path.join(src, "*"), model, home)
    assert again.count() == batch.count()
    captured = fr.run_capture(spark, os.path.join(src, "*"), model, os.path.join(scratch, "cap"))
    assert captured.where(F.col("probability") < 0.9).count() == 0
    assert captured.count() == batch.where(F.col("probability") >= 0.9).count()
