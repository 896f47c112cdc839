"""Image tables: decoding, features, labels, a seeded split and a softmax classifier.

Decoding and pixel work run per file inside ``mapInPandas`` (NumPy); labels,
splits, training, evaluation and scoring are Spark SQL and MLlib.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.functions import png
from demandlab.functions.batches import in_slices

FEATURE_SIZE = 28
CROP_SIZE = 150

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("crop", T.BinaryType()),
    ]
)


def decode_images(
    files: DataFrame,
    with_features: bool = False,
    crop: bool = False,
    size: int = FEATURE_SIZE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode ``content``; unreadable files are dropped.

    Adds height, width and channels, and optionally ``features`` (784 gray
    values in [0, 1]) and, with ``crop``, features of the central 150 x 150
    crop plus the crop's color bytes.  ``keep`` columns are passed through
    unchanged, which keeps a streaming input a single stream (no join back).
    """
    keep = tuple(keep)
    src = files.select("file_id", "content", *keep)
    schema = T.StructType(DECODED_SCHEMA.fields + [files.schema[c] for c in keep])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            out = []
            for n, (fid, content) in enumerate(zip(batch["file_id"], batch["content"])):
                img = png.decode_png(content)
                if img is None:
                    continue
                h, w, c = img.shape
                feats, crop_bytes = None, None
                if crop:
                    x0, y0, x1, y1 = png.crop_box(w, h, CROP_SIZE)
                    part = img[max(y0, 0) : y1, max(x0, 0) : x1]
                    color = part[:, :, :3] if c >= 3 else part[:, :, [0, 0, 0]]  # gray is a color with equal channels
                    crop_bytes = color.tobytes()
                    if with_features:
                        feats = png.features(part, size)
                elif with_features:
                    feats = png.features(img, size)
                extra = tuple(batch[k].iloc[n] for k in keep)
                out.append((fid, h, w, 1 if c <= 2 else 3, feats, crop_bytes, *extra))
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields]).astype(
                {"height": "int32", "width": "int32", "channels": "int32"}
            )

    return src.mapInPandas(run, schema)


def class_from_path(path: Column, root: str = "digits") -> Column:
    """The path segment after ``root/``."""
    return F.regexp_extract(path, rf"^{root}/([^/]+)/", 1)


def labeled_images(files: DataFrame, root: str = "digits") -> DataFrame:
    """Readable images under ``root/<class>/`` with their class, size and channels."""
    mine = files.where(F.col("path").startswith(f"{root}/"))
    decoded = decode_images(mine).select("file_id", "height", "width", "channels")
    return mine.select("file_id", "path", class_from_path(F.col("path"), root).alias("class")).join(
        decoded, "file_id"
    )


def unreadable_files(files: DataFrame, readable: DataFrame) -> DataFrame:
    """Files that did not decode (the ones the index skipped)."""
    return files.select("file_id", "path").join(readable.select("file_id"), "file_id", "left_anti")


def label_encoding(images: DataFrame) -> DataFrame:
    """Class -> 0-based index in code-point order, one-hot vector and image count.

    The window runs over the per-class aggregate (one row per class).
    """
    per_class = images.groupBy("class").agg(F.count(F.lit(1)).alias("images"))
    everything = Window.partitionBy()
    ranked = per_class.withColumn(
        "label_index", (F.row_number().over(Window.orderBy("class")) - 1).cast("int")
    ).withColumn("_n", F.count(F.lit(1)).over(everything))
    one_hot = F.transform(
        F.sequence(F.lit(0), F.col("_n") - 1),
        lambda i: F.when(i == F.col("label_index"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return ranked.select("class", "label_index", one_hot.alias("one_hot"), "images")


def split_column(key: Column, test: float = 0.3, seed: int = 2) -> Column:
    """'test' or 'train' from a hash of the key and the seed only.

    Independent of partitioning and of other rows: adding images never moves
    existing ones.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    return F.when(bucket < test, F.lit("test")).otherwise(F.lit("train"))


GRID_ROWS, GRID_COLUMNS = 9, 6


def framing_statement(size: int = FEATURE_SIZE, rows: int = GRID_ROWS, columns: int = GRID_COLUMNS) -> str:
    """SQL that finds the bright figure in the row-major ``features`` and samples it on a grid.

    The background is a plane through the means of the image's four edges, which evens out
    sloping light.  The figure's box holds the rows and columns with two or more pixels over half
    of its peak.  Each grid cell is the mean of four samples, so neither place nor size of the figure
    matters; its width by height is one more value.
    """
    last = size - 1

    def edge(index: str) -> str:
        return f"aggregate(sequence(0, {2 * size - 1}), 0D, (a, k) -> a + features[{index}]) / {2 * size}"

    edges = (
        f"{edge(f'k div 2 * {size} + k % 2')} AS _pl, {edge(f'k div 2 * {size} + {size - 2} + k % 2')} AS _pr, "
        f"{edge('k')} AS _pt, {edge(f'k + {size * (size - 2)}')} AS _pb"
    )
    ink = (
        f"transform(features, (v, i) -> v - (_pl + _pr + _pt + _pb) / 4 - (_pr - _pl) * (i % {size} - {last / 2}) / {size - 2}"
        f" - (_pb - _pt) * (i div {size} - {last / 2}) / {size - 2}) AS _pink"
    )
    peak = "greatest(array_max(_pink), 0.001D) AS _ppeak"

    def lines(index: str) -> str:
        lit = f"aggregate(sequence(0, {last}), 0, (a, k) -> a + IF(_pink[{index}] > _ppeak / 2, 1, 0))"
        return f"filter(sequence(0, {last}), n -> {lit} > 1)"

    spans = f"{lines(f'n * {size} + k')} AS _py, {lines(f'k * {size} + n')} AS _px"
    box = (
        f"coalesce(array_min(_py), 0) AS _py0, coalesce(array_max(_py), {last}) + 1 AS _py1, "
        f"coalesce(array_min(_px), 0) AS _px0, coalesce(array_max(_px), {last}) + 1 AS _px1"
    )
    y = f"int(_py0 + (b div {columns} + 0.25D + 0.5D * (k div 2)) * (_py1 - _py0) / {rows})"
    x = f"int(_px0 + (b % {columns} + 0.25D + 0.5D * (k % 2)) * (_px1 - _px0) / {columns})"
    cells = (
        f"transform(sequence(0, {rows * columns - 1}), b -> "
        f"aggregate(sequence(0, 3), 0D, (a, k) -> a + _pink[{y} * {size} + {x}]) / 4 / _ppeak) AS _pcells"
    )
    table = "__THIS__"
    for step in (edges, ink, peak, spans, box, cells):
        table = f"(SELECT *, {step} FROM {table})"
    picks = ", ".join(f"_pcells[{i}] AS _p{i}" for i in range(rows * columns))
    return f"SELECT *, {picks}, double(_px1 - _px0) / (_py1 - _py0) AS _p{rows * columns} FROM {table}"


def fit_classifier(train: DataFrame, max_iter: int = 100, reg: float = 1e-3) -> PipelineModel:
    """Softmax (multinomial logistic) regression with cross-entropy loss.

    The returned scoring model holds its preprocessing (finding and sampling the figure in the
    784 gray values, then a feature vector), the classifier, and the class names (label index ->
    class, in code-point order).
    """
    prep = [
        SQLTransformer(statement=framing_statement()),
        VectorAssembler(inputCols=[f"_p{i}" for i in range(GRID_ROWS * GRID_COLUMNS + 1)], outputCol="vec"),
    ]
    indexer = StringIndexer(
        inputCol="class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train)
    data = indexer.transform(PipelineModel(prep).transform(train)).select("vec", "label").cache()
    try:
        lr = LogisticRegression(
            featuresCol="vec", labelCol="label", family="multinomial", maxIter=max_iter, regParam=reg
        ).fit(data)
    finally:
        data.unpersist()
    namer = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel([*prep, lr, namer])


def class_names(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_p") or c in ("vec", "rawPrediction")])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (class name at the first largest score) and its probability."""
    scored = _drop_internal(model.transform(rows))
    return scored.withColumn("probability", F.array_max(vector_to_array("probability")))


def label_suspects(images: DataFrame, folds: int = 5, seed: int = 5) -> DataFrame:
    """Images whose class differs from what a model says that did not learn from them.

    ``images`` has ``file_id, class, features``; other columns stay.  A hash of the id deals the
    images to ``folds`` parts, and each part is scored by a model fitted on the others.  Without a
    second part to learn from, no image is a suspect.
    """
    part = F.pmod(F.xxhash64("file_id", F.lit(seed)), F.lit(folds))
    filled = [row[0] for row in images.select(part).distinct().collect()]
    suspects = images.limit(0).withColumns({"predicted": F.lit(""), "probability": F.lit(0.0)})
    for k in sorted(filled) if len(filled) > 1 else []:
        scored = score(fit_classifier(images.where(part != k)), images.where(part == k))
        suspects = suspects.unionByName(scored.where(F.col("predicted") != F.col("class")).select(suspects.columns))
    return suspects


def training_report(model: PipelineModel, data: DataFrame, eps: float = 1e-15) -> DataFrame:
    """One row: train and test row counts, test accuracy and test log-loss.

    Accuracy compares the predicted class name with the folder class; log-loss
    is the mean of ``-ln(p)`` of the true class (clipped at ``eps``), both over
    the ``split == 'test'`` rows only, in a single aggregation.
    """
    scored = model.transform(data)
    is_test = F.col("split") == "test"
    names = F.array(*[F.lit(c) for c in class_names(model)])
    p_true = F.element_at(vector_to_array("probability"), F.array_position(names, F.col("class")).cast("int"))
    return scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, (F.col("predicted") == F.col("class")).cast("double"))).alias(
            "accuracy"
        ),
        F.avg(F.when(is_test, -F.log(F.greatest(p_true, F.lit(eps))))).alias("log_loss"),
    )
