"""Digit classifier jobs: image checks, features, splits, scoring, evaluation, training.

The network is 784 inputs, a ReLU hidden layer and a 10-way softmax.  Saved
states live in ``mlp_params`` (tensor, i, j, value and Adam moments m, v).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.functions import normalized_text, one_hot
from shardfit.functions.pixels import unit_pixels
from shardfit.operators import digits, full_batch, mlp
from shardfit.operators import mlp_kernels as K
from shardfit.operators.batching import shuffled_batches
from shardfit.operators.ranking import with_position
from shardfit.plans.io import rows_df, run_folder, write_and_read
from shardfit.sources.tables import read_table

SCORING_RUN, SCORING_STEP = 9000006, 10000
SMALL_RUN = 9000007

_PX = """px AS (
  SELECT image_id, i, ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER / 255.0 AS x
  FROM imgs, range(784) t(i))"""

_WELL_FORMED = """imgs AS (
  SELECT image_id, any_value(label) AS label, any_value(split) AS split, any_value(pixels) AS pixels
  FROM digit_images
  WHERE height = 28 AND width = 28 AND octet_length(pixels) = 784
  GROUP BY image_id)"""

_HOLDOUT = """cand AS (
  SELECT image_id, any_value(label) AS label, any_value(pixels) AS pixels FROM digit_images
  WHERE height = 28 AND width = 28 AND octet_length(pixels) = 784 AND label BETWEEN 0 AND 9
    AND (split IS NULL OR lower(trim(split)) <> 'test')
  GROUP BY image_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY image_id) - 1 AS pos, count(*) OVER () AS n FROM cand),
held AS (SELECT *, CASE WHEN pos < (CASE WHEN n >= 60000 THEN 5000 ELSE n // 12 END)
                        THEN 'validation' ELSE 'train' END AS split FROM ranked)"""


def _model(run_id: int, step: int) -> str:
    return f"""w1 AS (SELECT i, j, value AS w FROM mlp_params WHERE run_id = {run_id} AND step = {step}
             AND tensor = 'hid_w' GROUP BY ALL),
b1 AS (SELECT j, value AS b FROM mlp_params WHERE run_id = {run_id} AND step = {step}
       AND tensor = 'hid_b' GROUP BY ALL),
w2 AS (SELECT i AS j, j AS k, value AS w FROM mlp_params WHERE run_id = {run_id} AND step = {step}
       AND tensor = 'sm_w' GROUP BY ALL),
b2 AS (SELECT j AS k, value AS b FROM mlp_params WHERE run_id = {run_id} AND step = {step}
       AND tensor = 'sm_b' GROUP BY ALL),
h AS (SELECT px.image_id, w1.j, greatest(sum(px.x * w1.w) + any_value(b1.b), 0) AS h
      FROM px JOIN w1 USING (i) JOIN b1 USING (j) GROUP BY px.image_id, w1.j),
z AS (SELECT h.image_id, w2.k, sum(h.h * w2.w) + any_value(b2.b) AS z
      FROM h JOIN w2 USING (j) JOIN b2 USING (k) GROUP BY h.image_id, w2.k),
zs AS (SELECT image_id, k, exp(z - max(z) OVER (PARTITION BY image_id)) AS ez FROM z),
p AS (SELECT image_id, k, ez / sum(ez) OVER (PARTITION BY image_id) AS p FROM zs)"""


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digit_images")


# ---------------------------------------------------------------- preparation

SCALE_PIXELS_SQL = """
WITH d AS (SELECT image_id, any_value(pixels) AS pixels FROM digit_images
           WHERE octet_length(pixels) = height * width GROUP BY image_id)
SELECT image_id, list(('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER / 255.0 ORDER BY i) AS features
FROM d, range(784 * 2) t(i) WHERE i < octet_length(pixels) GROUP BY image_id
"""


def scale_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Each image whose bytes match its size, as doubles scaled to [0, 1]."""
    imgs = _images(spark, folder).where(F.length("pixels") == F.col("height") * F.col("width"))
    return digits.distinct_images(imgs.select("image_id", "pixels")).select(
        "image_id", unit_pixels("pixels").alias("features")
    )


ONE_HOT_LABELS_SQL = """
WITH d AS (SELECT image_id, any_value(label) AS label FROM digit_images WHERE label BETWEEN 0 AND 9
           GROUP BY image_id)
SELECT image_id, label, list(CASE WHEN k = label THEN 1.0 ELSE 0.0 END ORDER BY k) AS target
FROM d, range(10) t(k) GROUP BY image_id, label
"""


def one_hot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled image's class as a ten-element 0/1 target vector."""
    imgs = _images(spark, folder).where(F.col("label").between(0, 9)).select("image_id", "label")
    return digits.distinct_images(imgs).select(
        "image_id", "label", one_hot("label").alias("target")
    )


DIGIT_IMAGE_CHECK_SQL = """
SELECT image_id,
       CASE WHEN octet_length(any_value(pixels)) <> any_value(height) * any_value(width) THEN 'short_pixels'
            WHEN any_value(height) <> 28 OR any_value(width) <> 28 THEN 'bad_size'
            WHEN any_value(label) IS NULL THEN 'no_label'
            WHEN any_value(label) < 0 OR any_value(label) > 9 THEN 'bad_label'
            ELSE 'ok' END AS status,
       lower(trim(any_value(split))) AS split
FROM digit_images GROUP BY image_id
"""


def digit_image_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every distinct image; writes the quarantine of failing ones."""
    status = digits.image_status(_images(spark, folder))
    out = run_folder(spark, "digit_image_check")
    checked = write_and_read(status, f"{out}/status")
    checked.where(F.col("status") != F.lit("ok")).write.parquet(f"{out}/quarantine")
    return checked


HOLDOUT_SPLIT_SQL = f"""
WITH {_HOLDOUT}
SELECT image_id, pos, split FROM held
"""


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable non-test images: the first 5,000 by id (a twelfth when few) validate."""
    return digits.holdout_split(_images(spark, folder), pixels=False).select("image_id", "pos", "split")


SHUFFLED_BATCHES_SQL = f"""
WITH {_HOLDOUT},
tr AS (SELECT image_id FROM held WHERE split = 'train'),
e AS (SELECT CAST(epoch AS INTEGER) AS epoch, image_id,
             ('0x' || substr(md5('42:' || epoch || ':' || image_id), 1, 8))::UBIGINT AS u
      FROM tr, range(2) t(epoch)),
o AS (SELECT epoch, image_id, row_number() OVER (ORDER BY epoch, u, image_id) - 1 AS position,
             count(*) OVER () AS total FROM e)
SELECT epoch, image_id, CAST(position // 100 AS BIGINT) AS batch FROM o WHERE position // 100 < total // 100
"""


def shuffled_batches_job(spark: SparkSession, folder: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """Training rows in a fresh seeded order each epoch, cut into 100-row batches."""
    train = digits.holdout_split(_images(spark, folder), pixels=False).where(F.col("split") == "train")
    out = shuffled_batches(train.select("image_id"), "image_id", epochs, seed, 100)
    return out.select("epoch", "image_id", "batch")


PREPARE_DIGIT_TRAINING_SET_SQL = f"""
WITH {_HOLDOUT}
SELECT image_id, split, label,
       list(('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER / 255.0 ORDER BY i) AS features,
       list(CASE WHEN i = label THEN 1.0 ELSE 0.0 END ORDER BY i) FILTER (WHERE i < 10) AS target
FROM held, range(784) t(i) GROUP BY image_id, split, label
"""


def prepare_digit_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table (split, label, features, target) and the quarantine."""
    imgs = _images(spark, folder)
    out = run_folder(spark, "digit_training_set")
    quarantine = digits.image_status(imgs).where(
        (F.col("status") != F.lit("ok")) | (F.col("split") == F.lit("test"))
    ).withColumn("reason", F.when(F.col("status") == "ok", F.lit("test")).otherwise(F.col("status")))
    quarantine.select("image_id", "reason").write.parquet(f"{out}/quarantine")
    return write_and_read(digits.training_set(imgs), f"{out}/training_set")


# ---------------------------------------------------------------- scoring


def _scoring_state(spark: SparkSession, folder: str, run_id: int = SCORING_RUN, step: int = SCORING_STEP):
    p, _, _ = mlp.load_state(read_table(spark, folder, "mlp_params"), run_id, step)
    return p


HIDDEN_ACTIVATIONS_SQL = f"""
WITH {_WELL_FORMED}, {_PX}, {_model(SCORING_RUN, SCORING_STEP)}
SELECT image_id, list(h ORDER BY j) AS hidden FROM h GROUP BY image_id
"""


def hidden_activations(spark: SparkSession, folder: str) -> DataFrame:
    """Hidden ReLU activations of every well-formed image under run 9000006."""
    p = _scoring_state(spark, folder)
    imgs = digits.well_formed(_images(spark, folder)).select("image_id", "pixels")
    return mlp.score(imgs, p, "hidden")


MLP_PREDICT_SQL = f"""
WITH {_WELL_FORMED}, {_PX}, {_model(SCORING_RUN, SCORING_STEP)}
SELECT image_id, list(p ORDER BY k) AS probs FROM p GROUP BY image_id
"""


def mlp_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities of every well-formed image under run 9000006."""
    p = _scoring_state(spark, folder)
    imgs = digits.well_formed(_images(spark, folder)).select("image_id", "pixels")
    return mlp.score(imgs, p, "probs")


CROSS_ENTROPY_BY_SPLIT_SQL = f"""
WITH {_WELL_FORMED.replace("GROUP BY image_id)", "GROUP BY image_id HAVING any_value(label) BETWEEN 0 AND 9)")},
{_PX}, {_model(SCORING_RUN, SCORING_STEP)}
SELECT coalesce(lower(trim(imgs.split)), 'unassigned') AS split, count(*) AS n,
       sum(-ln(least(greatest(p.p, 1e-10), 1))) AS cross_entropy
FROM p JOIN imgs ON imgs.image_id = p.image_id AND p.k = imgs.label
GROUP BY 1
"""


def cross_entropy_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and summed clipped cross-entropy of run 9000006 per stored split."""
    p = _scoring_state(spark, folder)
    rows = digits.labelled(_images(spark, folder)).select(
        F.coalesce(normalized_text("split"), F.lit("unassigned")).alias("split"), "label", "pixels"
    )
    return mlp.evaluate(rows, [(SCORING_RUN, SCORING_STEP, p)]).select("split", "n", "cross_entropy")


MLP_CHECKPOINT_EVAL_SQL = f"""
WITH {_HOLDOUT},
imgs AS (SELECT image_id, label, split, pixels FROM held),
{_PX},
prm AS (SELECT run_id, step, tensor, i, j, any_value(value) AS value FROM mlp_params GROUP BY ALL),
w1 AS (SELECT run_id, step, i, j, value AS w FROM prm WHERE tensor = 'hid_w'),
b1 AS (SELECT run_id, step, j, value AS b FROM prm WHERE tensor = 'hid_b'),
w2 AS (SELECT run_id, step, i AS j, j AS k, value AS w FROM prm WHERE tensor = 'sm_w'),
b2 AS (SELECT run_id, step, j AS k, value AS b FROM prm WHERE tensor = 'sm_b'),
h AS (SELECT w1.run_id, w1.step, px.image_id, w1.j, greatest(sum(px.x * w1.w) + any_value(b1.b), 0) AS h
      FROM px JOIN w1 USING (i) JOIN b1 USING (run_id, step, j) GROUP BY ALL),
z AS (SELECT h.run_id, h.step, h.image_id, w2.k, sum(h.h * w2.w) + any_value(b2.b) AS z
      FROM h JOIN w2 USING (run_id, step, j) JOIN b2 USING (run_id, step, k) GROUP BY ALL),
zs AS (SELECT *, exp(z - max(z) OVER (PARTITION BY run_id, step, image_id)) AS ez FROM z),
p AS (SELECT run_id, step, image_id, k, ez / sum(ez) OVER (PARTITION BY run_id, step, image_id) AS p FROM zs)
SELECT p.run_id, p.step, imgs.split, count(*) AS n, sum(-ln(least(greatest(p.p, 1e-10), 1))) AS cross_entropy
FROM p JOIN imgs ON imgs.image_id = p.image_id AND p.k = imgs.label
GROUP BY p.run_id, p.step, imgs.split
"""


def mlp_checkpoint_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved classifier state evaluated on the train and validation splits."""
    rows = digits.holdout_split(_images(spark, folder)).select("split", "label", "pixels")
    return mlp.evaluate_saves(rows, read_table(spark, folder, "mlp_params")).select(
        "run_id", "step", "split", "n", "cross_entropy"
    )


def _training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return digits.holdout_split(_images(spark, folder)).where(F.col("split") == "train")


MLP_GRADIENT_SQL = f"""
WITH {_HOLDOUT},
imgs AS (SELECT image_id, label, pixels FROM held WHERE split = 'train'),
{_PX},
prm AS (SELECT tensor, i, j, any_value(value) AS value FROM mlp_params
        WHERE run_id = {SMALL_RUN} AND step = 0 GROUP BY ALL),
w1 AS (SELECT i, j, value AS w FROM prm WHERE tensor = 'hid_w'),
b1 AS (SELECT j, value AS b FROM prm WHERE tensor = 'hid_b'),
w2 AS (SELECT i AS j, j AS k, value AS w FROM prm WHERE tensor = 'sm_w'),
b2 AS (SELECT j AS k, value AS b FROM prm WHERE tensor = 'sm_b'),
pre AS (SELECT px.image_id, w1.j, sum(px.x * w1.w) + any_value(b1.b) AS a
        FROM px JOIN w1 USING (i) JOIN b1 USING (j) GROUP BY ALL),
h AS (SELECT image_id, j, greatest(a, 0) AS h, a > 0 AS on FROM pre),
z AS (SELECT h.image_id, w2.k, sum(h.h * w2.w) + any_value(b2.b) AS z
      FROM h JOIN w2 USING (j) JOIN b2 USING (k) GROUP BY ALL),
zs AS (SELECT *, exp(z - max(z) OVER (PARTITION BY image_id)) AS ez FROM z),
p AS (SELECT image_id, k, ez / sum(ez) OVER (PARTITION BY image_id) AS p FROM zs),
pt AS (SELECT p.image_id, p.p AS p_true FROM p JOIN imgs ON imgs.image_id = p.image_id AND p.k = imgs.label),
dz AS (SELECT p.image_id, p.k, CASE WHEN pt.p_true >= 1e-10 THEN p.p - (p.k = imgs.label)::INT ELSE 0 END AS dz
       FROM p JOIN pt USING (image_id) JOIN imgs USING (image_id)),
dh AS (SELECT h.image_id, h.j, CASE WHEN h.on THEN sum(dz.dz * w2.w) ELSE 0 END AS dh
       FROM h JOIN w2 USING (j) JOIN dz ON dz.image_id = h.image_id AND dz.k = w2.k
       GROUP BY h.image_id, h.j, h.on)
SELECT 'hid_w' AS tensor, CAST(px.i AS INTEGER) AS i, CAST(dh.j AS INTEGER) AS j, sum(px.x * dh.dh) AS grad
FROM px JOIN dh USING (image_id) GROUP BY px.i, dh.j
UNION ALL
SELECT 'hid_b', 0, CAST(j AS INTEGER), sum(dh) FROM dh GROUP BY j
UNION ALL
SELECT 'sm_w', CAST(h.j AS INTEGER), CAST(dz.k AS INTEGER), sum(h.h * dz.dz) FROM h JOIN dz USING (image_id) GROUP BY h.j, dz.k
UNION ALL
SELECT 'sm_b', 0, CAST(k AS INTEGER), sum(dz) FROM dz GROUP BY k
"""


def mlp_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient of the summed clipped loss over all training images at run 9000007, step 0."""
    p, _, _ = mlp.load_state(read_table(spark, folder, "mlp_params"), SMALL_RUN, 0)
    return mlp.gradient_table(_training_rows(spark, folder).select("label", "pixels"), p)


MLP_ADAM_STEP_SQL = f"""
WITH g AS ({MLP_GRADIENT_SQL}),
s AS (SELECT tensor, i, j, any_value(value) AS value, any_value(m) AS m, any_value(v) AS v FROM mlp_params
      WHERE run_id = {SMALL_RUN} AND step = 0 GROUP BY ALL),
u AS (SELECT s.tensor, s.i, s.j, s.value, 0.9 * s.m + 0.1 * g.grad AS m, 0.999 * s.v + 0.001 * g.grad * g.grad AS v
      FROM s JOIN g USING (tensor, i, j))
SELECT CAST({SMALL_RUN} AS BIGINT) AS run_id, CAST(1 AS BIGINT) AS step, tensor, i, j,
       value - 0.01 * sqrt(1 - 0.999) / (1 - 0.9) * m / (sqrt(v) + 1e-8) AS value, m, v
FROM u
"""


def mlp_adam_step(spark: SparkSession, folder: str, lr: float = 0.01) -> DataFrame:
    """Exactly one full-batch Adam step from run 9000007's initial state."""
    p, m, v = mlp.load_state(read_table(spark, folder, "mlp_params"), SMALL_RUN, 0)
    rows = _training_rows(spark, folder).select("label", "pixels")
    _, _, g = mlp.gradient_sums(rows, p)
    K.adam_step(p, m, v, g, 1, lr)
    return mlp.state_frame(spark, p, m, v).select(
        F.lit(SMALL_RUN).cast("bigint").alias("run_id"), F.lit(1).cast("bigint").alias("step"),
        "tensor", "i", "j", "value", "m", "v",
    )


# ---------------------------------------------------------------- training


def _fixed_start(inputs: int, hidden: int, classes: int) -> dict:
    i = np.arange(inputs)[:, None]
    j = np.arange(hidden)[None, :]
    jj = np.arange(hidden)[:, None]
    k = np.arange(classes)[None, :]
    return {
        "hid_w": ((31 * i + 17 * j) % 23 - 11) / 88.0,
        "hid_b": np.zeros(hidden),
        "sm_w": ((13 * jj + 7 * k) % 19 - 9) / 36.0,
        "sm_b": np.zeros(classes),
    }


def embedding_examples(embeddings: DataFrame) -> DataFrame:
    """Embeddings with a planted class signal: +0.5 at the label's index."""
    ok = F.col("label").between(0, 9) & (F.size("embedding") == 64) & ~F.exists(
        "embedding", lambda e: e.isNull()
    )
    feats = F.transform(
        "embedding",
        lambda e, i: e.cast("double") + F.when(i == F.col("label"), F.lit(0.5)).otherwise(F.lit(0.0)),
    )
    return embeddings.where(ok).select(
        "vec_id", "label", feats.alias("features"),
        F.when(F.col("vec_id") < 50, F.lit("validation")).otherwise(F.lit("train")).alias("split"),
    )


def embeddings_mlp_fit(spark: SparkSession, folder: str, steps: int = 100, lr: float = 0.01) -> DataFrame:
    """Fixed-start 64-16-10 network, full-batch Adam, evaluated per split."""
    rows = embedding_examples(read_table(spark, folder, "embeddings")).persist()
    train = rows.where(F.col("split") == "train").select("label", "features").persist()
    p0 = _fixed_start(64, 16, 10)
    p, m, v, _ = mlp.fit_full_batch(train, p0, lr, steps)
    result = mlp.evaluate(rows.select("split", "label", "features"), [(0, steps, p)])
    out = result.select("split", F.col("step").cast("bigint"), "n", "cross_entropy").toPandas()
    train.unpersist()
    rows.unpersist()
    return spark.createDataFrame(out, "split string, step bigint, n bigint, cross_entropy double")


def _evaluate_final(spark: SparkSession, rows: DataFrame, p: dict, step: int) -> DataFrame:
    ev = mlp.evaluate(rows.select("split", "label", "pixels"), [(0, step, p)]).toPandas()
    return spark.createDataFrame(
        ev[["split", "n", "step", "cross_entropy"]],
        "split string, n bigint, step bigint, cross_entropy double",
    )


def _smallest_keys(keys: DataFrame, n_rows: int, needed: int, seed: int) -> DataFrame:
    """Rows that can reach the first ``needed`` positions of epoch 0.

    Those are the rows with the ``needed`` smallest shuffle keys; with the
    md5 keys uniform, a threshold a little above ``needed / n`` of the key
    range keeps them all plus a margin, checked by a count.  Ranking then
    sorts about ``needed`` rows instead of the whole training set; the full
    set is used when the margin falls short.
    """
    from shardfit.functions import hash_uint32

    frac = min(1.0, needed / max(1, n_rows) * 1.2 + 1e-4)
    threshold = int(frac * 4294967296)
    kept = keys.where(hash_uint32(F.lit(seed), F.lit(0), F.col("image_id")) < F.lit(threshold)).persist()
    if kept.count() >= needed:
        return kept
    kept.unpersist()
    return keys


def _shuffled_feed(train: DataFrame, n_rows: int, steps: int, batch_size: int, seed: int,
                   worker: int = 0, tick_offset: int = 0) -> DataFrame:
    """``step, worker, label, pixels`` rows of the first ``steps`` shuffled batches."""
    needed = steps * batch_size
    epochs = max(1, -(-needed // max(1, n_rows)))
    keys = train.select("image_id")
    if epochs == 1 and needed * 4 <= n_rows:
        keys = _smallest_keys(keys, n_rows, needed, seed)
    order = shuffled_batches(keys, "image_id", epochs, seed, batch_size)
    order = order.where(F.col("batch") < steps)
    return order.join(train.select("image_id", "label", "pixels"), "image_id").select(
        (F.col("batch") + F.lit(tick_offset)).alias("step"), F.lit(worker).alias("worker"),
        "label", "pixels",
    )


def _save_state(spark: SparkSession, p, m, v, step: int, path: str, run_id: int | None = None) -> DataFrame:
    frame = mlp.state_frame(spark, p, m, v)
    cols = [F.lit(step).cast("bigint").alias("step"), "tensor", "i", "j", "value", "m", "v"]
    if run_id is not None:
        cols.insert(0, F.lit(run_id).cast("bigint").alias("run_id"))
    return write_and_read(frame.select(*cols), path)


def train_classifier(spark: SparkSession, rows: DataFrame, out: str, steps: int = 10000,
                     hidden: int = 100, lr: float = 0.01, batch_size: int = 100,
                     seed: int = 42) -> DataFrame:
    """Adam on reshuffled batches of the rows with split 'train'; report every split.

    ``rows`` has image_id, split, label and pixels (784 bytes).  Writes the
    per-step trace and the model with Adam moments under ``out``.
    """
    rows = rows.persist()
    train = rows.where(F.col("split") == "train")
    n_train = train.count()
    if n_train == 0:
        rows.unpersist()
        raise ValueError("no training rows")
    # positions run on across epochs, so a batch may span epochs when rows are few
    feed = _shuffled_feed(train, n_train, steps, batch_size, seed)
    p0 = K.init_params(784, hidden, 10, seed)
    p, m, v, updates = mlp.train_segments(
        spark, feed.withColumn("step", F.col("step") + 1), p0, K.zeros_like(p0), K.zeros_like(p0),
        lr, out, mode="sync")
    _save_state(spark, p, m, v, updates, f"{out}/model")
    result = _evaluate_final(spark, rows, p, updates)
    rows.unpersist()
    return result


def fit_digit_mlp(spark: SparkSession, folder: str, steps: int = 10000, hidden: int = 100,
                  lr: float = 0.01, batch_size: int = 100, seed: int = 42) -> DataFrame:
    """Train 784-100-10 with Adam on reshuffled 100-row batches; report split losses.

    Writes the quarantine, the per-step trace and the model with Adam moments.
    """
    imgs = _images(spark, folder)
    out = run_folder(spark, "fit_digit_mlp")
    digits.image_status(imgs).where(F.col("status") != "ok").write.parquet(f"{out}/quarantine")
    rows = digits.holdout_split(imgs).select("image_id", "split", "label", "pixels")
    return train_classifier(spark, rows, out, steps, hidden, lr, batch_size, seed)


def _half_shards(train: DataFrame, shards: int = 2) -> DataFrame:
    ranked = with_position(train.select("image_id", "label", "pixels"), ["image_id"], pos="_r", total="_t")
    return ranked.withColumn("shard", F.expr(f"CAST((_r * {shards}) div _t AS INT)")).drop("_r", "_t")


def fit_mlp_data_parallel(spark: SparkSession, folder: str, rounds: int = 100, local_steps: int = 50,
                          hidden: int = 100, lr: float = 0.01, batch_size: int = 100,
                          seed: int = 42, shards: int = 2) -> DataFrame:
    """Each shard takes 50 local Adam steps per round, then parameters and moments are averaged."""
    imgs = _images(spark, folder)
    out = run_folder(spark, "fit_mlp_data_parallel")
    rows = digits.holdout_split(imgs).persist()
    train = _half_shards(rows.where(F.col("split") == "train"), shards).persist()
    sizes = {int(r["shard"]): int(r["count"]) for r in train.groupBy("shard").count().collect()}
    total_local = rounds * local_steps
    feeds = []
    for s, n_s in sorted(sizes.items()):
        part = train.where(F.col("shard") == s)
        feeds.append(_shuffled_feed(part, n_s, total_local, batch_size, seed + 1 + s, worker=s))
    feed = feeds[0]
    for f in feeds[1:]:
        feed = feed.unionByName(f)
    mlp.store_rounds(feed, f"{out}/feed", local_steps)
    p = K.init_params(784, hidden, 10, seed)
    m, v = K.zeros_like(p), K.zeros_like(p)
    for r in range(rounds):
        p, m, v = mlp.local_round(spark, f"{out}/feed", r, (p, m, v), lr, r * local_steps + 1, sizes)
        mlp.write_round(spark, p, m, v, r, (r + 1) * local_steps * len(sizes), f"{out}/rounds")
    steps = rounds * local_steps * len(sizes)
    _save_state(spark, p, m, v, steps, f"{out}/model")
    result = _evaluate_final(spark, rows, p, steps)
    rows.unpersist()
    train.unpersist()
    return result


def fit_mlp_async(spark: SparkSession, folder: str, steps: int = 10000, hidden: int = 100,
                  lr: float = 0.01, batch_size: int = 100, seed: int = 42) -> DataFrame:
    """Two workers on their own halves apply Adam updates from stale shared reads."""
    imgs = _images(spark, folder)
    out = run_folder(spark, "fit_mlp_async")
    rows = digits.holdout_split(imgs).persist()
    train = _half_shards(rows.where(F.col("split") == "train")).persist()
    sizes = {int(r["shard"]): int(r["count"]) for r in train.groupBy("shard").count().collect()}
    workers = sorted(sizes)
    ticks = -(-steps // len(workers))
    feeds = [
        _shuffled_feed(train.where(F.col("shard") == s), sizes[s], ticks, batch_size, seed + 1 + s, worker=s)
        for s in workers
    ]
    feed = feeds[0]
    for f in feeds[1:]:
        feed = feed.unionByName(f)
    p0 = K.init_params(784, hidden, 10, seed)
    p, m, v, updates = mlp.train_segments(
        spark, feed, p0, K.zeros_like(p0), K.zeros_like(p0), lr, out, mode="async", segment_steps=1000,
        first_step=0,
    )
    _save_state(spark, p, m, v, updates, f"{out}/model")
    result = _evaluate_final(spark, rows, p, updates)
    rows.unpersist()
    train.unpersist()
    return result


def resume_mlp_fit(spark: SparkSession, folder: str, run_id: int = SMALL_RUN,
                   batch_size: int = 100) -> DataFrame:
    """Continue run 9000007 from its latest save (parameters and Adam moments) to its limit."""
    runs = read_table(spark, folder, "train_runs").where(F.col("run_id") == F.lit(run_id)).collect()
    if not runs:
        raise ValueError(f"run {run_id} is not in train_runs")
    limit, lr = int(runs[0]["train_steps"]), float(runs[0]["learning_rate"])
    params = read_table(spark, folder, "mlp_params").where(F.col("run_id") == F.lit(run_id))
    last = params.agg(F.max("step")).collect()[0][0]
    if last is None:
        raise ValueError(f"run {run_id} has no saved classifier state")
    p, m, v = mlp.load_state(params, run_id, int(last))
    out = run_folder(spark, "resume_mlp_fit")
    train = with_position(_training_rows(spark, folder).select("image_id", "label", "pixels"),
                          ["image_id"], pos="_r", total="_t")
    n_batches = train.select("_t").limit(1).collect()
    n_batches = int(n_batches[0][0]) // batch_size if n_batches else 0
    if n_batches == 0 or limit <= last:
        return _save_state(spark, p, m, v, max(limit, int(last)), f"{out}/mlp_params", run_id)
    batched = train.withColumn("batch", F.expr(f"_r div {batch_size}")).where(F.col("batch") < n_batches)
    steps = spark.range(int(last) + 1, limit + 1).select(
        F.col("id").alias("step"), ((F.col("id") - 1) % n_batches).alias("batch")
    )
    feed = steps.join(batched, "batch").select("step", F.lit(0).alias("worker"), "label", "pixels")
    p, m, v, _ = mlp.train_segments(spark, feed, p, m, v, lr, out, mode="sync", first_t=int(last) + 1)
    return _save_state(spark, p, m, v, limit, f"{out}/mlp_params", run_id)


def wave_start(inputs: int, hidden: int, classes: int) -> dict:
    """Fixed initial parameters: zero biases, weights sin(k²) over 20 and over 7, k numbering a matrix's entries."""
    wave = lambda rows, columns: np.sin(np.arange(rows * columns, dtype=np.float64) ** 2).reshape(rows, columns)
    return {"hid_w": wave(inputs, hidden) / 20, "hid_b": np.zeros(hidden), "sm_w": wave(hidden, classes) / 7, "sm_b": np.zeros(classes)}


def _spread(rows: DataFrame, path: str) -> DataFrame:
    """Store images in files that all cores can share, with at most 80,000 images (about 64 MB) each."""
    n = rows.count()
    tasks = max(1, -(-n // 80_000), min(rows.sparkSession.sparkContext.defaultParallelism, n // 64))
    return write_and_read(rows.repartition(tasks, "image_id"), path)


def digit_full_batch_fit(spark: SparkSession, folder: str, steps: int = 100, hidden: int = 100, lr: float = 0.01) -> DataFrame:
    """Train 784-100-10 on all training images at once, every task sharing each Adam step; report split losses.

    Writes the unusable images with their numbers by reason, the model with Adam
    moments, and the loss of every step.
    """
    images = _images(spark, folder)
    out = run_folder(spark, "digit_full_batch_fit")
    unusable = write_and_read(digits.image_status(images).where(F.col("status") != "ok"), f"{out}/unusable")
    unusable.groupBy("status").count().write.parquet(f"{out}/unusable_counts")
    rows = _spread(digits.holdout_split(images).select("image_id", "split", "label", "pixels"), f"{out}/images")
    train = rows.where(F.col("split") == "train").select("label", "pixels").persist()
    p, _, _ = full_batch.train(train, wave_start(784, hidden, 10), steps, f"{out}/run", lr)
    train.unpersist()
    return _evaluate_final(spark, rows, p, steps)


def mlp_checkpoint_resume_check(spark: SparkSession, folder: str, steps: int = 20, stop: int = 10) -> DataFrame:
    """Whether a run that is saved after ``stop`` steps and resumed ends like one without a break.

    Both start from run 9000007's initial state and train on all training images.
    One row per parameter of the resumed run.
    """
    p, m, v = mlp.load_state(read_table(spark, folder, "mlp_params"), SMALL_RUN, 0)
    out = run_folder(spark, "mlp_checkpoint_resume_check")
    train = _spread(_training_rows(spark, folder).select("image_id", "label", "pixels"), f"{out}/images").select("label", "pixels").persist()
    full_batch.train(train, p, steps, f"{out}/unbroken", m=m, v=v)
    full_batch.train(train, p, stop, f"{out}/resumed", m=m, v=v)
    full_batch.train(train, p, steps, f"{out}/resumed", m=m, v=v)  # goes on from the stored save
    train.unpersist()
    resumed, unbroken = (full_batch.model_table(spark, f"{out}/{name}").read() for name in ("resumed", "unbroken"))
    return full_batch.agreement(resumed, unbroken).select(
        "tensor", "i", "j", F.lit(steps).cast("bigint").alias("step"), "value", "m", "v", "same")


DIGIT_CONFUSION_REPORT_SQL = f"""
WITH last AS (SELECT run_id, max(step) AS step FROM mlp_params GROUP BY run_id),
w AS (SELECT DISTINCT p.* FROM mlp_params p JOIN last USING (run_id, step)),
imgs AS (SELECT image_id, any_value(label) AS label, any_value(pixels) AS pixels FROM digit_images
         WHERE height = 28 AND width = 28 AND octet_length(pixels) = 784 AND label BETWEEN 0 AND 9
           AND lower(trim(split, ' \t\n\r')) = 'test' GROUP BY image_id),
{_PX},
h AS (SELECT run_id, image_id, w.j, greatest(sum(x * value) + any_value(b.value_b), 0) AS h
      FROM px JOIN w ON w.tensor = 'hid_w' AND w.i = px.i
      JOIN (SELECT run_id, j, value AS value_b FROM w WHERE tensor = 'hid_b') b USING (run_id, j)
      GROUP BY run_id, image_id, w.j),
z AS (SELECT run_id, image_id, w.j, sum(h * value) + any_value(b.value_b) AS z
      FROM h JOIN w USING (run_id) JOIN (SELECT run_id, j, value AS value_b FROM w WHERE tensor = 'sm_b') b
        ON b.run_id = h.run_id AND b.j = w.j
      WHERE w.tensor = 'sm_w' AND w.i = h.j GROUP BY run_id, image_id, w.j),
d AS (SELECT run_id, image_id, arg_max(j, (z, -j)) AS digit FROM z GROUP BY ALL)
SELECT run_id, any_value(last.step) AS step, label, digit, count(*) AS images,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share
FROM d JOIN imgs USING (image_id) JOIN last USING (run_id) GROUP BY run_id, label, digit
"""


def digit_confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which digits each run's last save takes for which, on the test images."""
    images = digits.labelled(_images(spark, folder).where(normalized_text("split") == "test")).select("label", "pixels").persist()
    counts = mlp.confusion(images, mlp.latest_saves(read_table(spark, folder, "mlp_params")))
    images.unpersist()
    per_label = Window.partitionBy("run_id", "label")
    return counts.withColumn("share", F.col("images") / F.sum("images").over(per_label))


def digit_settings_search(spark: SparkSession, folder: str, widths: tuple[int, ...] = (32, 100),
                          rates: tuple[float, ...] = (0.001, 0.01, 0.1), folds: int = 3, steps: int = 100) -> DataFrame:
    """Compare hidden widths and learning rates by cross-validation; train the best on all images and save it.

    One row per setting: the losses of all folds added up, each under a network that
    was trained on the others.  Of equal settings the narrower, then the slower one is best.
    """
    out = run_folder(spark, "digit_settings_search")
    ranked = digits.holdout_split(_images(spark, folder)).select("image_id", (F.col("pos") % folds).cast("int").alias("fold"), "label", "pixels")
    rows = _spread(ranked, f"{out}/images").drop("image_id").persist()
    settings = [(width, rate) for width in widths for rate in rates]
    candidates = [full_batch.Candidate(wave_start(784, width, 10), rate, fold) for width, rate in settings for fold in range(folds)]
    losses = full_batch.cross_validate(rows, candidates, steps)
    total = [sum(losses[folds * k: folds * (k + 1)]) for k in range(len(settings))]
    width, rate = best = min(zip(total, settings))[1]
    full_batch.train(rows.select("label", "pixels"), wave_start(784, width, 10), steps, f"{out}/best", rate)
    n = rows.count()
    rows.unpersist()
    return rows_df(spark, [(*setting, n, loss, setting == best) for setting, loss in zip(settings, total)],
                   "hidden_units int, learning_rate double, n bigint, cross_entropy double, best boolean")
