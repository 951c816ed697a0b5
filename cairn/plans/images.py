"""Image corpus jobs over packed pixels.

Images arrive decoded as ``(image_id, height, width, channels, data)`` with
``data`` row-major, channel last.  Resizing, texture codes and co-occurrence
counts hand whole images to NumPy inside tasks, and only their results leave
it.  Gray conversion and row profiles are higher-order array expressions
(``transform`` over a ``sequence`` of pixel positions).  Histograms explode
one image's pixels and group them; the image id leads every grouping key, so
the work spreads over images.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import pixels
from cairn.functions.columns import norm_lower
from cairn.operators.joins import enrich_lookup, small_side
from cairn.session import cut_lineage, output_dir, prepare, store_dir
from cairn.sources.store import cached_features, write_table
from cairn.sources.tables import read_table

# File extensions accepted as images.
ALLOWED_EXTENSIONS = ["jpg", "jpeg", "png"]
MAX_BYTES = 2 * 1024 * 1024
# Crop ratios of the multi-scale window plan and its total window budget.
CROP_RATIOS = [1.0, 0.7, 0.5, 0.3]
CROP_TOTAL = 50
CROP_MIN_SIDE = 64


def _read(spark, sf_dir, name, cols=None):
    prepare(spark)
    return read_table(spark, sf_dir, name, columns=cols)


def extension() -> Column:
    return F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))


def validation_reason() -> Column:
    """First failed file rule, or null for a valid image."""
    ext = extension()
    expected = F.col("height") * F.col("width") * F.col("channels")
    return (
        F.when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("bad_extension"))
        .when(F.col("n_bytes") > MAX_BYTES, F.lit("too_large"))
        .when(F.col("data").isNull() | (F.size("data") != expected), F.lit("bad_pixels"))
        .when(~F.col("channels").isin(1, 3), F.lit("bad_channels"))
    )


def image_validation(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Extension, size and pixel-array checks; invalid files are quarantined."""
    imgs = _read(spark, sf_dir, "images", ["image_id", "path", "n_bytes", "height", "width", "channels", "data"])
    res = imgs.select("image_id", extension().alias("extension"), validation_reason().alias("reason"))
    res = res.select("image_id", "extension", F.col("reason").isNull().alias("valid"), "reason")
    out = out or output_dir(spark, "image_validation")
    write_table(res.filter(~F.col("valid")), f"{out}/quarantine")
    return res


IMAGE_VALIDATION_SQL = """
WITH e AS (SELECT *, lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS extension FROM images),
r AS (SELECT image_id, extension,
        CASE WHEN extension NOT IN ('jpg', 'jpeg', 'png') THEN 'bad_extension'
             WHEN n_bytes > 2097152 THEN 'too_large'
             WHEN data IS NULL OR len(data) <> height * width * channels THEN 'bad_pixels'
             WHEN channels NOT IN (1, 3) THEN 'bad_channels' END AS reason FROM e)
SELECT image_id, extension, reason IS NULL AS valid, reason FROM r
"""


def valid_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    imgs = _read(spark, sf_dir, "images")
    return imgs.filter(validation_reason().isNull())


def split_and_class(path: Column | None = None) -> tuple[Column, Column]:
    path = F.col("path") if path is None else path
    folder = F.regexp_extract(path, r"^(train|valid)/([^/]+)/", 2)
    stem = F.regexp_extract(path, r"^targets/([^/]+)\.[^./]*$", 1)
    split = (F.when(path.startswith("train/"), "train").when(path.startswith("valid/"), "valid")
             .when(path.startswith("targets/"), "template"))
    cls = F.when(split == "template", norm_lower(stem)).otherwise(norm_lower(folder))
    return split, cls


def image_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files per (split, class) from folder paths, with the training code and
    whether the class is catalogued."""
    split, cls = split_and_class()
    v = valid_images(spark, sf_dir).select(split.alias("split"), cls.alias("class"))
    counts = v.groupBy("split", "class").agg(F.count(F.lit(1)).alias("files"))
    train_classes = v.filter(F.col("split") == "train").select("class").distinct()
    # One row per class: a small vocabulary window.
    from pyspark.sql import Window

    codes = train_classes.withColumn("code", (F.row_number().over(Window.orderBy("class")) - 1).cast("int"))
    marks = _read(spark, sf_dir, "landmarks", ["target_id"]).select(F.col("target_id").alias("class"),
                                                                   F.lit(True).alias("catalogued")).distinct()
    return counts.join(small_side(codes), "class", "left").join(small_side(marks), "class", "left").select(
        "split", "class", "files", "code", F.coalesce("catalogued", F.lit(False)).alias("catalogued"))


IMAGE_CATALOGUE_SQL = """
WITH v AS (SELECT * FROM images WHERE lower(regexp_extract(path, '\\.([^./]*)$', 1)) IN ('jpg', 'jpeg', 'png')
             AND n_bytes <= 2097152 AND data IS NOT NULL AND len(data) = height * width * channels
             AND channels IN (1, 3)),
c AS (SELECT CASE WHEN starts_with(path, 'train/') THEN 'train' WHEN starts_with(path, 'valid/') THEN 'valid'
                  WHEN starts_with(path, 'targets/') THEN 'template' END AS split,
        CASE WHEN starts_with(path, 'targets/') THEN lower(trim(regexp_extract(path, '^targets/([^/]+)\\.[^./]*$', 1), ' ' || chr(9)))
             ELSE lower(trim(regexp_extract(path, '^(train|valid)/([^/]+)/', 2), ' ' || chr(9))) END AS class
      FROM v),
codes AS (SELECT class, (row_number() OVER (ORDER BY class) - 1)::INTEGER AS code
          FROM (SELECT DISTINCT class FROM c WHERE split = 'train'))
SELECT c.split, c.class, count(*) AS files, codes.code,
  c.class IN (SELECT target_id FROM landmarks) AS catalogued
FROM c LEFT JOIN codes ON c.class = codes.class
GROUP BY c.split, c.class, codes.code
"""


# ------------------------------------------------------------- pixel maths

def gray_expr() -> Column:
    """8-bit gray: ``floor((299 R + 587 G + 114 B) / 1000)``; gray passes."""
    n = F.col("height") * F.col("width")
    d = F.col("data")
    rgb = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.least(F.greatest(
        F.floor((F.get(d, 3 * i) * 299 + F.get(d, 3 * i + 1) * 587 + F.get(d, 3 * i + 2) * 114) / 1000), F.lit(0)), F.lit(255)).cast("int"))
    return F.when(F.col("channels") == 1, d).otherwise(rgb)


def gray_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    v = valid_images(spark, sf_dir)
    return v.select("image_id", "path", "split", "label", "height", "width", gray_expr().alias("gray"))


def image_grayscale(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Every valid image as packed 8-bit gray; the gray table is written."""
    g = gray_images(spark, sf_dir).select("image_id", "height", "width", "gray")
    out = out or output_dir(spark, "image_grayscale")
    write_table(g, f"{out}/gray")
    return spark.read.parquet(f"{out}/gray")


def intensity_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each gray level present in each image."""
    g = gray_images(spark, sf_dir)
    return g.select("image_id", F.explode("gray").alias("level")).groupBy("image_id", "level").agg(
        F.count(F.lit(1)).alias("count")).select("image_id", F.col("level").cast("int"), "count")


def image_equalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Histogram equalisation per image with a 256-entry lookup built from
    the image's cumulative histogram (at most 256 rows per image)."""
    from pyspark.sql import Window

    g = gray_images(spark, sf_dir).select("image_id", "gray", (F.col("height") * F.col("width")).alias("n"))
    hist = g.select("image_id", "n", F.explode("gray").alias("v")).groupBy("image_id", "n", "v").agg(
        F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("image_id").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    wi = Window.partitionBy("image_id")
    hist = hist.withColumn("cdf", F.sum("c").over(w)).withColumn("cdf_min", F.min("cdf").over(wi)).withColumn(
        "levels", F.count(F.lit(1)).over(wi))
    new = F.when(F.col("levels") == 1, F.col("v")).otherwise(
        F.bround(F.lit(255.0) * (F.col("cdf") - F.col("cdf_min")) / (F.col("n") - F.col("cdf_min")), 0).cast("int"))
    lut = hist.groupBy("image_id").agg(F.map_from_entries(F.collect_list(F.struct("v", new.alias("nv")))).alias("lut"))
    return g.join(lut, "image_id").select("image_id", F.transform("gray", lambda x: F.col("lut")[x]).alias("equalized"))


def from_gray(change: Callable[[np.ndarray], object], kind: str) -> Column:
    """``change`` of each image's gray plane, as a column of type ``kind``.

    Tasks hand whole images to NumPy, so a pixel costs the same however large
    its image is.
    """
    @F.pandas_udf(kind)
    def planes(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        return pd.Series([change(pixels.gray(pixels.unpack(*image))) for image in zip(data, height, width, channels)], dtype=object)

    return planes("data", "height", "width", "channels")


def thumbnail(size: int) -> Column:
    """The gray image at ``size`` x ``size``; see ``pixels.resize``."""
    return from_gray(lambda plane: pixels.resize(plane, size, size).ravel().astype(np.int32), "array<int>")


def image_resize(spark: SparkSession, sf_dir: str, size: int = 32) -> DataFrame:
    """Every valid gray image resized to 32 x 32."""
    return valid_images(spark, sf_dir).select("image_id", thumbnail(size).alias("pixels"))


def crop_quotas(ratios=CROP_RATIOS, total=CROP_TOTAL) -> list[int]:
    """Windows per ratio: proportional to 1 / ratio^2, at least 1, the
    remainder to the smallest ratio."""
    w = [1 / (r * r) for r in ratios]
    q = [max(1, math.floor(total * x / sum(w))) for x in w]
    q[-1] += total - sum(q)
    return q


def crop_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Square crop windows per validation image and ratio."""
    v = valid_images(spark, sf_dir).filter(F.col("split") == "valid").select("image_id", "height", "width")
    plan = F.array(*[F.struct(F.lit(r).alias("ratio"), F.lit(q).alias("quota"))
                     for r, q in zip(CROP_RATIOS, crop_quotas())])
    x = v.select("image_id", "height", "width", F.explode(plan).alias("p"))
    side = F.greatest(F.lit(CROP_MIN_SIDE), F.floor(F.least("height", "width") * F.col("p.ratio"))).cast("int")
    x = x.withColumn("side", side)
    skipped = (F.col("side") > F.col("height")) | (F.col("side") > F.col("width"))
    positions = F.when(skipped, F.lit(0)).otherwise(
        (F.col("height") - F.col("side") + 1).cast("long") * (F.col("width") - F.col("side") + 1))
    return x.select("image_id", F.col("p.ratio").alias("ratio"), "side", F.col("p.quota").cast("int").alias("quota"),
                    skipped.alias("skipped"), F.least(F.col("p.quota").cast("long"), positions).alias("windows"))


CROP_WINDOWS_SQL = """
WITH v AS (SELECT * FROM images WHERE lower(regexp_extract(path, '\\.([^./]*)$', 1)) IN ('jpg', 'jpeg', 'png')
             AND n_bytes <= 2097152 AND data IS NOT NULL AND len(data) = height * width * channels
             AND channels IN (1, 3) AND split = 'valid'),
p AS (SELECT * FROM (VALUES (1.0, 2), (0.7, 5), (0.5, 11), (0.3, 32)) t(ratio, quota)),
x AS (SELECT image_id, height, width, ratio, quota,
        greatest(64, floor(least(height, width) * ratio))::INTEGER AS side FROM v, p)
SELECT image_id, ratio::DOUBLE AS ratio, side, quota::INTEGER AS quota, side > height OR side > width AS skipped,
  least(quota, CASE WHEN side > height OR side > width THEN 0
                    ELSE (height - side + 1)::BIGINT * (width - side + 1) END)::BIGINT AS windows
FROM x
"""


def lbp_frequencies(g: DataFrame, grid: int = 4) -> DataFrame:
    """``(image_id, block, code, frequency)`` on a grid x grid block layout;
    leftover rows and columns are ignored.

    A task counts the codes of an image, so only counts leave it.
    """
    @F.pandas_udf("cell array<int>, n array<int>")
    def counts(gray: pd.Series, height: pd.Series, width: pd.Series) -> pd.DataFrame:
        found = [pixels.texture_counts(np.asarray(g).reshape(h, w), grid) for g, h, w in zip(gray, height, width)]
        cells = [np.flatnonzero(c).astype(np.int32) for c in found]
        return pd.DataFrame({"cell": pd.Series(cells, dtype=object),
                             "n": pd.Series([c[at].astype(np.int32) for c, at in zip(found, cells)], dtype=object)})

    size = F.floor(F.col("height") / grid) * F.floor(F.col("width") / grid)
    coded = g.select("image_id", size.alias("size"), counts("gray", "height", "width").alias("c"))
    coded = coded.select("image_id", "size", F.explode(F.arrays_zip("c.cell", "c.n")).alias("c"))
    return coded.groupBy("image_id", "c.cell", "size").agg(F.sum("c.n").alias("n")).select(
        "image_id", F.floor(F.col("cell") / 256).cast("int").alias("block"), (F.col("cell") % 256).alias("code"),
        (F.col("n") / F.col("size")).alias("frequency"))


def lbp_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block histograms of texture codes for every valid gray image."""
    v = valid_images(spark, sf_dir)
    return lbp_frequencies(v.select("image_id", "height", "width", from_gray(np.ravel, "array<int>").alias("gray")))


def profile_expr(segments: int = 20, threshold: int = 30) -> Column:
    """Bright pixels per row, maximum per band, scaled by the overall maximum."""
    H, W, g = F.col("height"), F.col("width"), F.col("gray")
    rows = F.transform(F.sequence(F.lit(0), H - 1),
                       lambda y: F.size(F.filter(F.slice(g, y * W + 1, W), lambda v: v > threshold)))

    def band(i):
        lo = F.floor(i * H / segments).cast("int")
        hi = F.floor((i + 1) * H / segments).cast("int")
        return F.when(hi > lo, F.array_max(F.slice(rows, lo + 1, hi - lo))).otherwise(F.lit(0))

    bands = F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), band)
    top = F.array_max(rows)
    return F.when(top > 0, F.transform(bands, lambda b: b / top)).otherwise(
        F.transform(bands, lambda b: b * 0.0))


def width_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """20-band width profile of every valid gray image."""
    return gray_images(spark, sf_dir).select("image_id", profile_expr().alias("profile"))


def _srgb_linear(c: Column) -> Column:
    v = c / 255.0
    return F.when(v <= 0.04045, v / 12.92).otherwise(F.pow((v + 0.055) / 1.055, 2.4))


def _lab_f(t: Column) -> Column:
    d = 6.0 / 29.0
    return F.when(t > d ** 3, F.pow(t, 1.0 / 3.0)).otherwise(t / (3 * d * d) + 4.0 / 29.0)


def lab_pixels(df: DataFrame) -> DataFrame:
    """One row per pixel of 3-channel images with 8-bit L, a, b."""
    px = df.select("image_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("height") * F.col("width") - 1),
        lambda i: F.struct(F.col("data")[3 * i].alias("r"), F.col("data")[3 * i + 1].alias("g"),
                           F.col("data")[3 * i + 2].alias("b")))).alias("i", "p"))
    r, g, b = _srgb_linear(F.col("p.r")), _srgb_linear(F.col("p.g")), _srgb_linear(F.col("p.b"))
    # sRGB to CIE XYZ (D65) and the D65 reference white.
    x = (0.4124564 * r + 0.3575761 * g + 0.1804375 * b) / 0.95047
    y = 0.2126729 * r + 0.7151522 * g + 0.0721750 * b
    z = (0.0193339 * r + 0.1191920 * g + 0.9503041 * b) / 1.08883
    fx, fy, fz = _lab_f(x), _lab_f(y), _lab_f(z)
    L = 116 * fy - 16
    A = 500 * (fx - fy)
    B = 200 * (fy - fz)

    def byte(e):
        return F.least(F.greatest(F.bround(e, 0), F.lit(0.0)), F.lit(255.0))

    return px.select("image_id", byte(L * 255.0 / 100.0).alias("L"), byte(A + 128).alias("A"), byte(B + 128).alias("B"))


def moments_of(px: DataFrame) -> DataFrame:
    aggs = []
    for ch in ("L", "A", "B"):
        aggs += [F.avg(ch).alias(f"m{ch}"), F.stddev_pop(ch).alias(f"s{ch}"),
                 F.avg(F.pow(F.col(ch), 3)).alias(f"e3{ch}"), F.avg(F.pow(F.col(ch), 2)).alias(f"e2{ch}")]
    g = px.groupBy("image_id").agg(*aggs)
    vals = []
    for ch in ("L", "A", "B"):
        m, s = F.col(f"m{ch}"), F.col(f"s{ch}")
        third = F.col(f"e3{ch}") - 3 * m * F.col(f"e2{ch}") + 2 * F.pow(m, 3)
        vals += [m, s, third / F.pow(s + 1e-8, 3)]
    return g.select("image_id", F.array(*vals).alias("moments"))


def color_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, deviation and skewness of 8-bit Lab channels per colour image."""
    v = valid_images(spark, sf_dir).filter(F.col("channels") == 3)
    return moments_of(lab_pixels(v))


def glcm_features(spark: SparkSession, sf_dir: str, size: int = 128) -> DataFrame:
    """Symmetric co-occurrence texture at 0 and 45 degrees on 128 x 128 gray
    images: energy, contrast, homogeneity and correlation, averaged."""
    def texture(plane):
        return pixels.cooccurrence(pixels.resize(plane, size, size))

    f = valid_images(spark, sf_dir).select("image_id", from_gray(texture, "array<double>").alias("f"))
    # An image that was delivered twice has one row.
    return f.groupBy("image_id").agg(*[F.avg(F.col("f")[i]).alias(c) for i, c in enumerate(
        ("energy", "contrast", "homogeneity", "correlation"))])


def recognition_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue details for each image's labelled landmark (case-blind)."""
    imgs = _read(spark, sf_dir, "images", ["image_id", "label"]).select("image_id", norm_lower("label").alias("target"))
    marks = _read(spark, sf_dir, "landmarks", ["target_id", "name", "year", "location", "current_status"])
    return enrich_lookup(imgs, marks, F.col("target"), "target_id", ["name", "year", "location", "current_status"])


RECOGNITION_ENRICHMENT_SQL = """
SELECT i.image_id, lower(trim(i.label, ' ' || chr(9))) AS target, coalesce(l.name, '') AS name,
  coalesce(l.year, '') AS year, coalesce(l.location, '') AS location,
  coalesce(l.current_status, '') AS current_status, l.target_id IS NOT NULL AS found
FROM images i LEFT JOIN landmarks l ON l.target_id = lower(trim(i.label, ' ' || chr(9)))
"""


def top_k_classes(spark: SparkSession, sf_dir: str, k: int = 3, size: int = 32) -> DataFrame:
    """Softmax over per-class scores ``-mean |thumb - class mean| / 10``.

    The mean thumbnails, one for each class of the catalogue, go to every task,
    and each image meets all of them there.
    """
    from pyspark.sql import Window

    thumbs = cut_lineage(valid_images(spark, sf_dir).select(
        "image_id", "split", norm_lower("label").alias("class"), thumbnail(size).alias("t")))
    means = thumbs.filter(F.col("split") == "train").select("class", F.posexplode("t").alias("pos", "v")).groupBy(
        "class", "pos").agg(F.avg("v").alias("m")).groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct("pos", "m")))["m"].alias("m")).collect()

    @F.pandas_udf("array<double>")
    def scores(t: pd.Series) -> pd.Series:
        own = np.vstack(t)
        return pd.Series(list(np.column_stack([-np.abs(own - r["m"]).mean(axis=1) / 10 for r in means])), dtype=object)

    if not means:
        return spark.createDataFrame([], "image_id long, rank int, class string, probability double")
    classes = F.array(*[F.lit(r["class"]).cast("string") for r in means])
    scored = thumbs.select("image_id", F.posexplode(scores("t")).alias("at", "s")).select(
        "image_id", F.get(classes, F.col("at")).alias("class"), "s").groupBy("image_id", "class").agg(F.avg("s").alias("s"))
    wi = Window.partitionBy("image_id")
    prob = scored.withColumn("e", F.exp(F.col("s") - F.max("s").over(wi)))
    prob = prob.withColumn("probability", F.col("e") / F.sum("e").over(wi))
    rk = Window.partitionBy("image_id").orderBy(F.col("probability").desc(), F.col("class"))
    return prob.withColumn("rank", F.row_number().over(rk).cast("int")).filter(F.col("rank") <= k).select(
        "image_id", "rank", "class", "probability")


def image_feature_cache(spark: SparkSession, sf_dir: str, cache: str | None = None, width: int = 29) -> DataFrame:
    """Width profile (20) and colour moments (9) per valid colour image,
    computed once and reused only when the stored width is 29."""
    cache = cache or store_dir(spark, "image_feature_cache", sf_dir, ["images"])

    def build():
        v = valid_images(spark, sf_dir).filter(F.col("channels") == 3)
        prof = v.select("image_id", "height", "width", gray_expr().alias("gray")).select(
            "image_id", profile_expr().alias("profile"))
        mom = moments_of(lab_pixels(v))
        return prof.join(mom, "image_id").select(
            "image_id", F.concat(F.col("profile").cast("array<double>"), "moments").alias("features"))

    return cached_features(spark, cache, build, width)
