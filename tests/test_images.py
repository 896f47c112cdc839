"""Image decoding, features, labels, split and the digit classifier."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from demandlab.functions import batches, png
from demandlab.operators import images as im
from demandlab.plans import images as plan
from demandlab.streaming.frames import label_accuracy


def make_png(pixels: np.ndarray, filt: int = 0) -> bytes:
    """Encode an 8-bit gray (h, w) or RGB (h, w, 3) array as PNG."""
    h, w = pixels.shape[:2]
    color = 0 if pixels.ndim == 2 else 2
    rows = pixels.reshape(h, -1).astype(np.uint8)
    raw = b""
    prev = np.zeros(rows.shape[1], dtype=np.int32)
    bpp = 1 if color == 0 else 3
    for y in range(h):
        line = rows[y].astype(np.int32)
        if filt == 1:
            left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
            enc = (line - left) & 0xFF
        elif filt == 2:
            enc = (line - prev) & 0xFF
        else:
            enc = line
        raw += bytes([filt]) + enc.astype(np.uint8).tobytes()
        prev = line

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("filt", [0, 1, 2])
def test_png_round_trip(filt):
    rng = np.random.default_rng(filt)
    gray = rng.integers(0, 256, (28, 28))
    rgb = rng.integers(0, 256, (20, 30, 3))
    assert (png.decode_png(make_png(gray, filt))[:, :, 0] == gray).all()
    assert (png.decode_png(make_png(rgb, filt)) == rgb).all()
    assert png.decode_png(make_png(gray, filt)[:60]) is None


def test_features_crop_and_labels(spark):
    white = make_png(np.full((28, 28), 255))
    frame = make_png(np.zeros((480, 640, 3)))
    files = spark.createDataFrame(
        [(1, "digits/2/a.png", white), (2, "digits/0/b.png", white[:40]), (3, "digits/1/c.png", white),
         (4, "digits/3/d.png", make_png(np.zeros((32, 32))))],
        "file_id bigint, path string, content binary",
    )
    feats = im.decode_images(files, with_features=True).orderBy("file_id").collect()
    assert [r.file_id for r in feats] == [1, 3, 4]
    assert feats[0].features == [1.0] * 784
    assert feats[2].features == [0.0] * 784
    frames = spark.createDataFrame([(9, frame)], "file_id bigint, content binary")
    crop = im.decode_images(frames, crop=True).first()
    assert (crop.width, crop.height) == (640, 480)
    assert png.crop_box(640, 480) == (245, 165, 395, 315)
    assert len(crop.crop) == 150 * 150 * 3
    labels = im.label_encoding(im.labeled_images(files)).orderBy("class").collect()
    assert [(r["class"], r.label_index, r.images) for r in labels] == [("1", 0, 1), ("2", 1, 1), ("3", 2, 1)]
    assert labels[1].one_hot == [0.0, 1.0, 0.0]


def test_split_is_stable(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "file_id")
    a = ids.select("file_id", im.split_column(F.col("file_id")).alias("s"))
    b = ids.repartition(7).select("file_id", im.split_column(F.col("file_id")).alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.where("s = 'test'").count() / 20000
    assert abs(share - 0.3) < 0.02


def test_argmax_takes_first_maximum(spark):
    df = spark.createDataFrame([([0.1, 0.45, 0.45],)], "p array<double>")
    assert df.select(F.array_position("p", F.array_max("p")) - 1).first()[0] == 1


def test_classifier_accuracy_and_reload(spark, sf001):
    report = plan.digit_classifier_training(spark, sf001).first()
    assert report.accuracy >= 0.85
    assert report.log_loss == report.log_loss and report.log_loss < 5
    first = plan.digit_predictions(spark, sf001)
    again = im.score(PipelineModel.load(plan.model_path(spark)),
                     plan._split_features(spark, sf001).where("split = 'test'")).select(
        "file_id", "class", "predicted", "probability")
    assert first.exceptAll(again).count() == 0
    rows = first.collect()
    assert all(0.1 <= r.probability <= 1 for r in rows)
    assert len(rows) == report.test_rows


def test_image_folder_source(spark):
    import os
    import tempfile

    from demandlab.sources.image_folders import read_labeled_image_folder

    root = tempfile.mkdtemp(prefix="imgs-")
    for cls, value in (("0", 0), ("7", 255)):
        os.makedirs(os.path.join(root, cls))
        with open(os.path.join(root, cls, "a.png"), "wb") as fh:
            fh.write(make_png(np.full((28, 28), value)))
    with open(os.path.join(root, "7", "broken.png"), "wb") as fh:
        fh.write(make_png(np.zeros((28, 28)))[:50])
    rows = sorted((r["class"], r.height, r.width, r.channels, r.data[0]) for r in read_labeled_image_folder(spark, root).collect())
    assert rows == [("0", 28, 28, 1, 0), ("7", 28, 28, 1, 255)]


def test_argmax_and_class_name(spark):
    from demandlab.functions.arrays import argmax, class_name

    df = spark.createDataFrame([([0.1, 0.45, 0.45],), ([0.9, 0.05, 0.05],)], "p array<double>")
    got = [tuple(r) for r in df.select(argmax(F.col("p")), class_name(argmax(F.col("p")), ["a", "b", "c"])).collect()]
    assert got == [(1, "b"), (0, "a")]


def test_index_reports_skipped_files(spark, odd):
    from demandlab.session import current_table

    index = plan.labeled_image_index(spark, odd)
    report = current_table(spark, "labeled_image_skips").first()
    digits = spark.read.parquet(f"{odd}/image_files.parquet").where("path LIKE 'digits/%'").count()
    assert report.files == digits and report.readable == index.count()
    assert report.skipped == digits - index.count() and report.skipped >= 1


def test_classifier_reads_digits_in_uneven_light(spark, sf001):
    """Test digits, dimmed and laid over a bright slope, are still told apart."""
    plan.digit_classifier_training(spark, sf001)
    model = plan.load_model(spark, sf001)
    digits = plan._split_features(spark, sf001).where("split = 'test'")
    lit = digits.withColumn(
        "features", F.expr("transform(features, (v, i) -> greatest(0.2D + 0.01D * (i % 28) + 0.005D * (i div 28), 0.9D * v))")
    )
    right = im.score(model, lit).agg(F.avg((F.col("predicted") == F.col("class")).cast("int"))).first()[0]
    assert right >= 0.85


def test_blank_image_gets_a_class(spark, sf001):
    blank = spark.createDataFrame([(1, [0.0] * 784), (2, [1.0] * 784)], "file_id long, features array<double>")
    rows = im.score(plan.load_model(spark, sf001), blank).collect()
    assert all(r["predicted"] is not None and 0 < r["probability"] <= 1 for r in rows)


def test_accuracy_counts_labelled_and_scored_frames(spark):
    scored = spark.createDataFrame([(1, "7"), (2, "1"), (3, "7"), (4, "2")], "file_id long, predicted string")
    labels = spark.createDataFrame([(1, "7"), (2, "7"), (3, None), (5, "3")], "file_id long, class string")
    assert [tuple(r) for r in label_accuracy(scored, labels).collect()] == [("7", 2, 1, 0.5)]


def packed_png(samples: np.ndarray, color: int, depth: int, interlaced: bool = False, palette: bytes = b"") -> bytes:
    """Encode (h, w, channels) samples of any kind and depth, unfiltered."""
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    raw = b""
    for x0, y0, dx, dy in passes if interlaced else [(0, 0, 1, 1)]:
        for row in samples[y0::dy, x0::dx]:
            bits = "".join(format(int(v), f"0{depth}b") for v in row.ravel())
            if bits:
                bits += "0" * (-len(bits) % 8)
                raw += b"\0" + int(bits, 2).to_bytes(len(bits) // 8, "big")

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    h, w = samples.shape[:2]
    header = struct.pack(">IIBBBBB", w, h, depth, color, 0, 0, int(interlaced))
    colors = chunk(b"PLTE", palette) if palette else b""
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + colors + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("color,depth,channels", [(0, 1, 1), (0, 2, 1), (0, 4, 1), (0, 16, 1), (2, 8, 3), (2, 16, 3), (4, 8, 2), (6, 16, 4)])
def test_every_depth_and_row_order_decodes(color, depth, channels, interlaced):
    for shape in ((11, 13), (1, 1), (3, 2)):
        samples = np.random.default_rng(5).integers(0, 2**depth, (*shape, channels))
        want = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
        assert np.array_equal(png.decode_png(packed_png(samples, color, depth, interlaced)), want)


def test_palette_becomes_rgb():
    samples = np.array([[[0], [1], [2]]])
    image = png.decode_png(packed_png(samples, 3, 2, palette=bytes([9, 8, 7, 1, 2, 3, 255, 0, 255])))
    assert image.tolist() == [[[9, 8, 7], [1, 2, 3], [255, 0, 255]]]
    assert png.decode_png(packed_png(samples, 3, 2, palette=bytes(3))) is None


def test_images_in_a_wrong_folder_are_suspects(spark, sf001):
    images = plan.digit_features(spark, sf001)
    moved = F.pmod("file_id", F.lit(20)) == 3
    other = ((F.col("class").cast("int") + 3) % 10).cast("string")
    mixed = images.withColumn("moved", moved).withColumn("class", F.when(moved, other).otherwise(F.col("class"))).cache()
    found = im.label_suspects(mixed, folds=3).collect()
    assert sum(r["moved"] for r in found) >= 0.8 * mixed.where("moved").count() > 0
    assert len(found) <= 0.15 * mixed.count()
    assert all(r["predicted"] != r["class"] and 0 < r["probability"] <= 1 for r in found)
    assert im.label_suspects(mixed.limit(1)).count() == 0


def test_decoding_holds_few_images_at_a_time(spark, monkeypatch):
    files = spark.createDataFrame([], "file_id long, content binary")
    monkeypatch.setattr(type(files), "mapInPandas", lambda self, run, schema: run)
    task = im.decode_images(files, with_features=True, crop=True)
    many = pd.DataFrame({"file_id": range(1000), "content": [make_png(np.zeros((160, 160)))] * 1000})
    pieces = list(task(iter([many])))
    assert max(map(len, pieces)) <= batches.ROWS
    assert pd.concat(pieces)["file_id"].tolist() == list(range(1000))
