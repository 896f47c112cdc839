"""The digit-image job: folders of PNGs -> features -> classifier -> scores.

Images come from the landed ``image_files`` table (path and PNG bytes).  The
classifier is MLlib's multinomial logistic regression (softmax with
cross-entropy), trained and evaluated on a seeded hash split and saved with
its class names so that batch and streaming scoring jobs can load it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import images as im
from demandlab.session import materialize, table_path, write_table
from demandlab.sources import tables

TEST_SHARE = 0.3
SEED = 2
MODEL_NAME = "models/digit_classifier"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "image_files")


def labeled_image_index(spark: SparkSession, root: str) -> DataFrame:
    """Readable images under ``digits/<class>/``; unreadable files are skipped.

    The index is written as ``labeled_image_index`` together with a one-row
    ``labeled_image_skips`` report (files, readable, skipped); decoding runs
    once for both.
    """
    index = write_table(im.labeled_images(_files(spark, root)), spark, "labeled_image_index")
    files = _files(spark, root).where(F.col("path").startswith("digits/"))
    report = files.join(index.select("file_id", F.lit(True).alias("_ok")), "file_id", "left").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_ok").isNotNull()).alias("readable"),
        F.count_if(F.col("_ok").isNull()).alias("skipped"),
    )
    write_table(report, spark, "labeled_image_skips")
    return index


def unreadable_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Image files (digits and frames) that could not be decoded: the skip report."""
    files = _files(spark, root)
    readable = im.decode_images(files).select("file_id")
    return im.unreadable_files(files, readable).withColumn(
        "folder", F.regexp_extract(F.col("path"), "^([^/]+)/", 1)
    )


def _labeled_features(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root).where(F.col("path").startswith("digits/"))
    feats = im.decode_images(files, with_features=True).select("file_id", "features")
    return files.select("file_id", "path", im.class_from_path(F.col("path")).alias("class")).join(
        feats, "file_id"
    )


def digit_features(spark: SparkSession, root: str) -> DataFrame:
    """784 gray values in [0, 1] per readable digit image."""
    return _labeled_features(spark, root).drop("path")


def digit_label_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Digit images that probably lie in the wrong class folder, for a person to check."""
    images = materialize(_labeled_features(spark, root).where(F.col("class").isNotNull()), "labeled-features")
    return im.label_suspects(images).drop("features")


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    return im.label_encoding(labeled_image_index(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 split that depends only on file_id and the seed."""
    return labeled_image_index(spark, root).select(
        "file_id", "class", im.split_column(F.col("file_id"), TEST_SHARE, SEED).alias("split")
    )


def _split_features(spark: SparkSession, root: str) -> DataFrame:
    return digit_features(spark, root).withColumn(
        "split", im.split_column(F.col("file_id"), TEST_SHARE, SEED)
    )


def model_path(spark: SparkSession) -> str:
    return table_path(spark, MODEL_NAME)


def digit_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the training split, save the model, evaluate on the test split."""
    data = materialize(_split_features(spark, root), "digit_training_data")
    model = im.fit_classifier(data.where(F.col("split") == "train"))
    model.write().overwrite().save(model_path(spark))
    return im.training_report(PipelineModel.load(model_path(spark)), data)


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved digit model; trained first when none has been saved yet."""
    path = model_path(spark)
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        digit_classifier_training(spark, root)
    return PipelineModel.load(path)


def digit_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test-split images scored with the saved model."""
    model = load_model(spark, root)
    test = _split_features(spark, root).where(F.col("split") == "test")
    return im.score(model, test).select("file_id", "class", "predicted", "probability")


def frame_crop_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Central 150 x 150 crop box of every readable camera frame."""
    frames = _files(spark, root).where(F.col("path").startswith("frames/"))
    sizes = im.decode_images(frames).select("file_id", "width", "height")
    x0 = F.floor(F.col("width") / 2 - im.CROP_SIZE / 2).cast("int")
    y0 = F.floor(F.col("height") / 2 - im.CROP_SIZE / 2).cast("int")
    return sizes.select(
        "file_id",
        "width",
        "height",
        x0.alias("x0"),
        y0.alias("y0"),
        (x0 + im.CROP_SIZE).alias("x1"),
        (y0 + im.CROP_SIZE).alias("y1"),
    )
