"""The ReLU/softmax classifier on Spark: state tables, scoring, loss, gradients, training.

Rows stay on executors.  Parameters travel to the tasks as a broadcast whose
size is checked first (``MAX_PARAMS``); per-task partial sums of losses and
gradients come back through Spark aggregates.  Sequential minibatch training
runs in segments: the batches of a bounded range of steps are co-located in
one task, which applies them in order and writes the state it reached.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardfit.functions.pixels import byte_matrix, feature_matrix, row_slices
from shardfit.operators import mlp_kernels as K
from shardfit.operators.vector_sums import SCHEMA as SUM_SCHEMA
from shardfit.operators.vector_sums import partial_sum, tree_sum

MAX_PARAMS = 20_000_000

STATE_SCHEMA = "tensor string, i int, j int, value double, m double, v double"


# ---------------------------------------------------------------- state tables


def load_state(params: DataFrame, run_id: int, step: int):
    """Parameters and Adam moments of one save, as NumPy arrays.

    Returns ``(params, m, v)``.  The hidden width is the number of hid_b
    entries; inputs and classes come from hid_w and sm_b.  Raises when the
    save is missing or larger than ``MAX_PARAMS``.
    """
    sel = params.where((F.col("run_id") == F.lit(run_id)) & (F.col("step") == F.lit(step)))
    sel = sel.dropDuplicates(["tensor", "i", "j"]).select("tensor", "i", "j", "value", "m", "v")
    count = sel.count()
    if count == 0:
        raise ValueError(f"no saved classifier state for run {run_id} at step {step}")
    if count > MAX_PARAMS:
        raise ValueError(f"state of {count} parameters exceeds the broadcast limit {MAX_PARAMS}")
    pdf = sel.toPandas()
    return state_from_pandas(pdf)


def load_states(params: DataFrame, limit: int = MAX_PARAMS):
    """Saved states in ``params`` as lists of ``(run_id, step, params)``.

    Each list holds at most ``limit`` values, so any number of saves can be
    scored one list after another.  Raises when a single save is larger.
    """
    sel = params.dropDuplicates(["run_id", "step", "tensor", "i", "j"]).select(
        "run_id", "step", "tensor", "i", "j", "value")
    chunks, room = [], 0
    for r in sel.groupBy("run_id", "step").count().orderBy("run_id", "step").collect():
        if r["count"] > limit:
            raise ValueError(f"state of {r['count']} parameters exceeds the broadcast limit {limit}")
        if r["count"] > room:
            chunks.append([])
            room = limit
        chunks[-1].append((r["run_id"], r["step"]))
        room -= r["count"]
    for saves in chunks:
        # saves are in order, so a chunk is a range of (run_id, step)
        key, ends = F.struct("run_id", "step"), [F.struct(F.lit(a).alias("run_id"), F.lit(b).alias("step")) for a, b in (saves[0], saves[-1])]
        pdf = sel.where((key >= ends[0]) & (key <= ends[1])).toPandas()
        pdf["m"] = 0.0
        pdf["v"] = 0.0
        yield [(int(run_id), int(step), state_from_pandas(part)[0])
               for (run_id, step), part in sorted(pdf.groupby(["run_id", "step"]), key=lambda kv: kv[0])]


def state_from_pandas(pdf: pd.DataFrame):
    dims = {}
    for t in K.TENSORS:
        part = pdf[pdf["tensor"] == t]
        if part.empty:
            raise ValueError(f"saved state lacks tensor {t}")
        dims[t] = part
    hidden = len(dims["hid_b"])
    classes = len(dims["sm_b"])
    inputs = int(dims["hid_w"]["i"].max()) + 1
    shape = K.shapes(inputs, hidden, classes)
    for t in K.TENSORS:
        if len(dims[t]) != np.prod(shape[t]):
            raise ValueError(f"saved state has {len(dims[t])} values of tensor {t} instead of {np.prod(shape[t])}")
    out = []
    for col in ("value", "m", "v"):
        d = {}
        for t in K.TENSORS:
            arr = np.zeros(shape[t])
            part = dims[t]
            if t.endswith("_b"):
                arr[part["j"].to_numpy()] = part[col].to_numpy(float)
            else:
                arr[part["i"].to_numpy(), part["j"].to_numpy()] = part[col].to_numpy(float)
            d[t] = arr
        out.append(d)
    return tuple(out)


def state_pandas(p: dict, m: dict | None = None, v: dict | None = None) -> pd.DataFrame:
    """Long form ``tensor, i, j, value, m, v`` (biases have i = 0)."""
    m = m or K.zeros_like(p)
    v = v or K.zeros_like(p)
    frames = []
    for t in K.TENSORS:
        arr = p[t]
        if arr.ndim == 1:
            i = np.zeros(arr.size, dtype=np.int32)
            j = np.arange(arr.size, dtype=np.int32)
        else:
            i, j = np.meshgrid(np.arange(arr.shape[0], dtype=np.int32),
                               np.arange(arr.shape[1], dtype=np.int32), indexing="ij")
            i, j = i.ravel(), j.ravel()
        frames.append(pd.DataFrame({
            "tensor": t, "i": i, "j": j, "value": arr.ravel(), "m": m[t].ravel(), "v": v[t].ravel(),
        }))
    return pd.concat(frames, ignore_index=True)


def state_frame(spark: SparkSession, p: dict, m: dict | None = None, v: dict | None = None) -> DataFrame:
    """A Spark DataFrame of the long-form state (model-sized, built via Arrow)."""
    pdf = state_pandas(p, m, v)
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    schema = T._parse_datatype_string(STATE_SCHEMA)
    return spark.createDataFrame(table.to_pandas(), schema)


def _ship(spark: SparkSession, obj, size: int):
    if size > MAX_PARAMS:
        raise ValueError(f"{size} parameters exceed the broadcast limit {MAX_PARAMS}")
    return spark.sparkContext.broadcast(obj)


def _size(p: dict) -> int:
    return int(sum(np.asarray(a).size for a in p.values()))


# ---------------------------------------------------------------- scoring


def _list_column(mat: np.ndarray) -> pa.Array:
    n, w = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * w, w, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.ravel().astype(np.float64)))


def score(df: DataFrame, params: dict, what: str = "probs", key: str = "image_id") -> DataFrame:
    """Per row: ``key`` and ``hidden`` activations or class ``probs``.

    ``df`` carries ``key`` and ``pixels`` (bytes) or ``features`` (doubles).
    """
    spark = df.sparkSession
    shipped = _ship(spark, params, _size(params))
    width = int(params["hid_w"].shape[0])
    feat = "features" if "features" in df.columns else "pixels"
    schema = T.StructType([df.schema[key], T.StructField(what, T.ArrayType(T.DoubleType()))])

    def run(batches):
        p = shipped.value
        for batch in row_slices(batches):
            x = feature_matrix(batch, width)
            h, probs = K.forward(x, p)
            out = h if what == "hidden" else probs
            yield pa.RecordBatch.from_arrays([batch.column(0), _list_column(out)], names=[key, what])

    return df.select(key, feat).mapInArrow(run, schema)


def evaluate(df: DataFrame, states: list, by: str = "split") -> DataFrame:
    """n and summed clipped cross-entropy per model and per value of ``by``.

    ``by`` is a string column (such as the split); null groups stay null.

    ``states`` is a list of ``(run_id, step, params)``; all of them go to the
    tasks in one broadcast, every task scores its rows under each, and
    per-task partial sums meet in one aggregate.
    """
    spark = df.sparkSession
    shipped = _ship(spark, [(r, s, p) for r, s, p in states], sum(_size(p) for _, _, p in states))
    feat = "features" if "features" in df.columns else "pixels"
    schema = T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("step", T.LongType()),
        T.StructField(by, df.schema[by].dataType), T.StructField("_n", T.LongType()),
        T.StructField("_ce", T.DoubleType()),
    ])

    def run(batches):
        models = shipped.value
        for batch in row_slices(batches):
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            groups = batch.column(0).to_pylist()
            keys = pd.Series(groups)
            runs, steps, gs, ns, ces = [], [], [], [], []
            inputs = {}
            for run_id, step, p in models:
                width = int(p["hid_w"].shape[0])
                x = inputs.setdefault(width, None)
                if x is None:
                    x = inputs[width] = feature_matrix(batch, width)
                _, probs = K.forward(x, p)
                losses = K.row_losses(probs, labels)
                sums = pd.Series(losses).groupby(keys, dropna=False).agg(["count", "sum"])
                for g, row in sums.iterrows():
                    runs.append(int(run_id))
                    steps.append(int(step))
                    gs.append(None if (isinstance(g, float) and np.isnan(g)) else g)
                    ns.append(int(row["count"]))
                    ces.append(float(row["sum"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs, pa.int64()), pa.array(steps, pa.int64()),
                 pa.array(gs, pa.string()),
                 pa.array(ns, pa.int64()), pa.array(ces, pa.float64())],
                names=["run_id", "step", by, "_n", "_ce"],
            )

    partial = df.select(by, "label", feat).mapInArrow(run, schema)
    return partial.groupBy("run_id", "step", by).agg(
        F.sum("_n").alias("n"), F.sum("_ce").alias("cross_entropy")
    )


def evaluate_saves(df: DataFrame, params: DataFrame, by: str = "split", limit: int = MAX_PARAMS) -> DataFrame:
    """``evaluate`` for every saved state, in chunks of at most ``limit`` values."""
    # one row per save and group; each chunk is done with before the next is loaded
    found = [r for states in load_states(params, limit) for r in evaluate(df, states, by).collect()]
    return df.sparkSession.createDataFrame(found, evaluate(df, [], by).schema)


# ---------------------------------------------------------------- gradients


def _vec(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a, dtype=np.float64).tobytes()


def gradient_sums(df: DataFrame, params: dict, tasks: int | None = None):
    """Summed loss, row count and gradient over all rows of ``df``.

    Each partition adds up its own rows and hands in one vector; ``tree_sum``
    adds these.  ``tasks`` is the number of partitions, if known.
    """
    shipped = _ship(df.sparkSession, params, _size(params))
    width = int(params["hid_w"].shape[0])
    feat = "features" if "features" in df.columns else "pixels"

    def run(batches):
        p = shipped.value
        n, loss, acc = 0, 0.0, None
        for batch in row_slices(batches):
            labels = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            x = feature_matrix(batch, width)
            part_loss, g = K.loss_and_gradient(x, labels, p)
            flat = K.flatten(g)
            acc = flat if acc is None else acc + flat
            n += len(labels)
            loss += part_loss
        if acc is not None:
            yield partial_sum(n, loss, acc)

    partial = df.select("label", feat).mapInArrow(run, SUM_SCHEMA)
    n, loss, vec = tree_sum(partial, tasks or partial.rdd.getNumPartitions())
    shipped.unpersist()
    return loss, n, K.zeros_like(params) if vec is None else K.unflatten(vec, params)


def gradient_table(df: DataFrame, params: dict) -> DataFrame:
    """The gradient as a table: one row per parameter ``tensor, i, j, grad``."""
    spark = df.sparkSession
    shipped = _ship(spark, params, _size(params))
    width = int(params["hid_w"].shape[0])
    names = state_pandas(params)[["tensor", "i", "j"]]
    tensor_col = pa.array(names["tensor"].to_numpy(object), pa.string())
    i_col = pa.array(names["i"].to_numpy(np.int32))
    j_col = pa.array(names["j"].to_numpy(np.int32))
    feat = "features" if "features" in df.columns else "pixels"
    schema = T.StructType([
        T.StructField("tensor", T.StringType()), T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()), T.StructField("_g", T.DoubleType()),
    ])

    def run(batches):
        p, acc = shipped.value, None
        for batch in row_slices(batches):
            labels = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = K.flatten(K.loss_and_gradient(feature_matrix(batch, width), labels, p)[1])
            acc = flat if acc is None else acc + flat
        if acc is not None:
            yield pa.RecordBatch.from_arrays([tensor_col, i_col, j_col, pa.array(acc)], names=["tensor", "i", "j", "_g"])

    partial = df.select("label", feat).mapInArrow(run, schema)
    return partial.groupBy("tensor", "i", "j").agg(F.sum("_g").alias("grad"))


# ---------------------------------------------------------------- training


def fit_full_batch(df: DataFrame, params: dict, lr: float, steps: int, m=None, v=None, first_t: int = 1):
    """Adam on the gradient of all rows of ``df``, one Spark job per step.

    ``df`` should be persisted by the caller; each step broadcasts fresh
    parameters, so the lineage never grows.  Returns ``(params, m, v, losses)``.
    """
    p = {k: a.copy() for k, a in params.items()}
    m = {k: a.copy() for k, a in m.items()} if m else K.zeros_like(p)
    v = {k: a.copy() for k, a in v.items()} if v else K.zeros_like(p)
    losses, tasks = [], df.rdd.getNumPartitions()
    for t in range(first_t, first_t + int(steps)):
        loss, _, g = gradient_sums(df, p, tasks)
        losses.append(loss)
        K.adam_step(p, m, v, g, t, lr)
    return p, m, v, losses


def _state_arrays(p, m, v):
    return K.flatten(p), K.flatten(m), K.flatten(v)


SEGMENT_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()), T.StructField("worker", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("value", T.BinaryType()), T.StructField("m", T.BinaryType()),
    T.StructField("v", T.BinaryType()),
])


def _segment_runner(shipped, shape_like, width, lr, mode):
    def run(table):
        (pv, mv, vv), t0 = shipped.value
        p = K.unflatten(pv, shape_like)
        mm = K.unflatten(mv, shape_like)
        vvv = K.unflatten(vv, shape_like)
        steps_col = table.column("step").to_numpy()
        workers = table.column("worker").to_numpy()
        labels_all = table.column("label").to_numpy().astype(np.int64)
        x_all = byte_matrix(table.column("pixels"), width)
        order = np.lexsort((workers, steps_col))
        steps_col, workers, labels_all, x_all = (
            steps_col[order], workers[order], labels_all[order], x_all[order])
        out_steps, out_workers, out_loss = [], [], []
        t = t0
        bounds = np.flatnonzero(np.diff(steps_col)) + 1
        for idx in np.split(np.arange(len(steps_col)), bounds):
            if mode == "async":
                snap = {k: a.copy() for k, a in p.items()}
                ws = workers[idx]
                grads = []
                for w in np.unique(ws):
                    sel = idx[ws == w]
                    loss, g = K.loss_and_gradient(x_all[sel] / 255.0, labels_all[sel], snap)
                    grads.append((w, loss, g))
                for w, loss, g in grads:
                    K.adam_step(p, mm, vvv, g, t, lr)
                    out_steps.append(t)
                    out_workers.append(int(w))
                    out_loss.append(loss)
                    t += 1
            else:
                loss, g = K.loss_and_gradient(x_all[idx] / 255.0, labels_all[idx], p)
                K.adam_step(p, mm, vvv, g, t, lr)
                out_steps.append(t)
                out_workers.append(int(workers[idx[0]]))
                out_loss.append(loss)
                t += 1
        n = len(out_steps)
        value = [None] * (n - 1) + [_vec(K.flatten(p))]
        mcol = [None] * (n - 1) + [_vec(K.flatten(mm))]
        vcol = [None] * (n - 1) + [_vec(K.flatten(vvv))]
        return pa.table({
            "step": pa.array(out_steps, pa.int64()), "worker": pa.array(out_workers, pa.int32()),
            "loss": pa.array(out_loss, pa.float64()),
            "value": pa.array(value, pa.binary()), "m": pa.array(mcol, pa.binary()),
            "v": pa.array(vcol, pa.binary()),
        })


    return run


def train_segments(
    spark: SparkSession,
    feed: DataFrame,
    params: dict,
    m: dict,
    v: dict,
    lr: float,
    out_dir: str,
    segment_steps: int = 2000,
    mode: str = "sync",
    first_t: int = 1,
    first_step: int | None = None,
):
    """Sequential minibatch Adam over a feed of ``step, worker, label, pixels`` rows.

    The feed is written once, partitioned by segment (``segment_steps``
    consecutive steps); each segment is one task that replays its steps in
    order from the state the previous segment wrote, and writes its trace
    rows and final state under ``out_dir/trace``.  A segment holds at most
    ``segment_steps`` batches, whatever the data size.

    ``first_step`` is the feed's first step number (``first_t`` by default);
    ``first_t`` is the Adam update count of the first update.

    ``mode="sync"``: the rows of a step form one batch.  ``mode="async"``: a
    step is a tick in which every worker reads the same shared parameters and
    computes its gradient on its own batch; the Adam updates then land one
    after another, each counting as an update (stale reads, as when workers
    do not synchronize).  Returns ``(params, m, v, updates)``.
    """
    feed_dir = f"{out_dir}/feed"
    origin = int(first_t if first_step is None else first_step)
    staged = feed.withColumn("segment", F.expr(f"(step - {origin}) div {int(segment_steps)}"))
    staged.write.partitionBy("segment").parquet(feed_dir)
    stored = spark.read.parquet(feed_dir)
    segments = [int(r[0]) for r in stored.select("segment").distinct().orderBy("segment").collect()]
    shape_like = {k: a.copy() for k, a in params.items()}
    width = int(params["hid_w"].shape[0])
    state = _state_arrays(params, m, v)
    t_next = int(first_t)
    updates = 0
    for seg in segments:
        shipped = spark.sparkContext.broadcast((state, t_next))

        run = _segment_runner(shipped, shape_like, width, lr, mode)

        part = stored.where(F.col("segment") == seg).select("step", "worker", "label", "pixels")

        def whole(batches, run=run):
            # the segment's bounded rows, read by one task without a shuffle
            table = pa.Table.from_batches(list(batches))
            if table.num_rows:
                yield from run(table).to_batches()

        part.coalesce(1).mapInArrow(whole, SEGMENT_SCHEMA).write.parquet(f"{out_dir}/trace/segment={seg}")
        written = spark.read.parquet(f"{out_dir}/trace/segment={seg}").select(
            "value", "m", "v", F.count(F.lit(1)).over(Window.partitionBy()).alias("_rows")
        ).where(F.col("value").isNotNull()).collect()[0]
        state = tuple(np.frombuffer(written[c], dtype=np.float64).copy() for c in ("value", "m", "v"))
        done = int(written["_rows"])
        updates += done
        t_next += done
    p = K.unflatten(state[0], shape_like)
    return p, K.unflatten(state[1], shape_like), K.unflatten(state[2], shape_like), updates


def store_rounds(feed: DataFrame, path: str, local_steps: int) -> None:
    """Store the rows of data-parallel training with one file per round and shard.

    ``feed`` has ``step`` (from 0), ``worker`` (the shard), ``label`` and ``pixels``.
    """
    rounds = feed.withColumn("round", F.expr(f"step div {int(local_steps)}"))
    tasks = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rounds.repartition(tasks, "round", "worker").sortWithinPartitions("round", "worker", "step")
    # a single row group keeps a file in one task when it is read
    dealt.write.option("parquet.block.size", 1 << 30).partitionBy("round", "worker").parquet(path)


def local_round(spark: SparkSession, path: str, number: int, state: tuple[dict, dict, dict], lr: float,
                first_t: int, weights: dict[int, int]) -> tuple[dict, dict, dict]:
    """One data-parallel round: every shard runs its local Adam steps in the task that reads its file.

    ``path`` was written by ``store_rounds``.  Returns the averages of parameters
    and moments, weighted by ``weights[shard]`` (the shard's training rows).
    """
    shape_like, size = state[0], _size(state[0])
    shipped = spark.sparkContext.broadcast([K.flatten(part) for part in state])
    total, width = sum(weights.values()), int(shape_like["hid_w"].shape[0])

    def train(table: pa.Table) -> np.ndarray:
        p, m, v = (K.unflatten(a, shape_like) for a in shipped.value)
        steps, labels = table["step"].to_numpy(), table["label"].to_numpy().astype(np.int64)
        x = byte_matrix(table["pixels"], width)
        order = np.argsort(steps, kind="stable")
        for t, own in enumerate(np.split(order, np.flatnonzero(np.diff(steps[order])) + 1), first_t):
            _, g = K.loss_and_gradient(x[own] / 255.0, labels[own], p)
            K.adam_step(p, m, v, g, t, lr)
        return np.concatenate([K.flatten(part) for part in (p, m, v)])

    def run(batches):
        # the files of a task come one after another, so a shard is done when the next one begins
        done, added, shard, held = 0, np.zeros(3 * size), None, []
        for batch in chain(batches, [None]):
            workers = batch["worker"].to_numpy() if batch is not None else np.array([-1])
            for own in np.split(np.arange(len(workers)), np.flatnonzero(np.diff(workers)) + 1):
                if not len(own):
                    continue
                if workers[own[0]] != shard and held:
                    added += weights[int(shard)] / total * train(pa.Table.from_batches(held))
                    done, held = done + 1, []
                shard = workers[own[0]]
                if batch is not None:
                    held.append(batch.slice(own[0], len(own)))
        if done:
            yield partial_sum(done, 0.0, added)

    schema = "step bigint, label int, pixels binary, round int, worker int"
    rows = spark.read.schema(schema).parquet(path).where(F.col("round") == number).select("step", "worker", "label", "pixels")
    done, _, average = tree_sum(rows.mapInArrow(run, SUM_SCHEMA), len(weights))
    shipped.unpersist()
    if done != len(weights):
        raise RuntimeError(f"round {number} was trained by {done} tasks' shards instead of {len(weights)}")
    return tuple(K.unflatten(part, shape_like) for part in np.split(average, 3))


def write_round(spark: SparkSession, p: dict, m: dict, v: dict, round_no: int, step: int, path: str) -> None:
    """Append the shared state after a round as one compact row (a resume point).

    value, m and v are the flattened tensors (hid_w, hid_b, sm_w, sm_b in
    row-major order) as little-endian float64 bytes.
    """
    row = (int(round_no), int(step), _vec(K.flatten(p)), _vec(K.flatten(m)), _vec(K.flatten(v)))
    schema = "round int, step bigint, value binary, m binary, v binary"
    spark.createDataFrame([row], schema).write.mode("append").parquet(path)


def save_classifier(spark: SparkSession, path: str, run_id: int, step: int, params: dict, m: dict, v: dict) -> None:
    """Append a classifier save (parameters and Adam moments) to the table at ``path``."""
    frame = state_frame(spark, params, m, v)
    frame.select(F.lit(int(run_id)).cast("bigint").alias("run_id"), F.lit(int(step)).cast("bigint").alias("step"),
                 "tensor", "i", "j", "value", "m", "v").write.mode("append").parquet(path)


def load_classifier(spark: SparkSession, path: str, run_id: int):
    """The latest save of ``run_id`` at ``path``: ``(step, params, m, v)``."""
    return latest_state(spark.read.parquet(path), run_id)


def latest_state(params: DataFrame, run_id: int):
    """The latest save of ``run_id`` in a table of saves: ``(step, params, m, v)``."""
    saves = params.where(F.col("run_id") == F.lit(run_id))
    step = saves.agg(F.max("step")).collect()[0][0]
    if step is None:
        raise ValueError(f"run {run_id} has no saved classifier state")
    p, m, v = load_state(saves, run_id, int(step))
    return int(step), p, m, v


def classify(df: DataFrame, params: dict, key: str) -> DataFrame:
    """``key``, the most probable class as ``digit`` (ties: the smallest) and its ``probability``."""
    best = F.array_max("probs")
    return score(df, params, "probs", key).select(
        key, (F.array_position("probs", best) - 1).cast("int").alias("digit"), best.alias("probability"))


def latest_saves(params: DataFrame) -> DataFrame:
    """The rows of each run's last save."""
    last = params.groupBy("run_id").agg(F.max("step").alias("step"))
    return params.join(F.broadcast(last), ["run_id", "step"], "left_semi")  # one row per run


def confusion(df: DataFrame, params: DataFrame, limit: int = MAX_PARAMS) -> DataFrame:
    """For every save: how many rows of each ``label`` are taken for each ``digit``.

    Saves are sent to the tasks in chunks of at most ``limit`` values, one chunk
    after another; each leaves a row per save, label and digit.
    """
    spark, found = df.sparkSession, []
    schema = "run_id bigint, step bigint, label int, digit int, images bigint"
    for states in load_states(params, limit):
        shipped = _ship(spark, states, sum(_size(p) for _, _, p in states))

        def count(batches, shipped=shipped):
            for batch in row_slices(batches):
                labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
                for run_id, step, p in shipped.value:
                    x = feature_matrix(batch, int(p["hid_w"].shape[0]))
                    pairs = np.stack([labels, K.forward(x, p)[1].argmax(axis=1)])
                    (label, digit), images = np.unique(pairs, axis=1, return_counts=True)
                    columns = [np.full(len(images), run_id), np.full(len(images), step), label.astype(np.int32), digit.astype(np.int32), images]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run_id", "step", "label", "digit", "images"])

        counts = df.select("label", "pixels").mapInArrow(count, schema).groupBy("run_id", "step", "label", "digit")
        found += counts.agg(F.sum("images").alias("images")).collect()
        shipped.unpersist()
    return spark.createDataFrame(found, schema)
