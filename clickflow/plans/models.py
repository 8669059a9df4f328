"""Model jobs: scoring with stored weights, training, cross-validation, baselines."""

from __future__ import annotations

import math
import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import log_loss_term, utc_date
from ..model import network as net
from ..model import training
from ..model.inputs import apply_inputs, fit_inputs, token_key
from ..model.scoring import score_rows
from ..model.token_table import save_table
from ..operators import metrics, sampling
from ..operators.lookup import lookup
from ..runtime import DEFAULT_BROADCAST_ROWS, bounded_rows, qualified_path, work_path
from ..sources.tables import read_table
from ..spec import CATEGORICAL, LABEL, NUMERIC, PLACEMENT_LABEL
from .placements import placements
from .preparation import filled_records
from .profiling import impressions, labelled

# Small model used by the jobs: embedding width 4, two interaction layers of 8
# maps, one hidden layer of 16 units.
SMALL = dict(dim=4, cin=(8, 8), dnn=(16,))
CLASS_WEIGHTS = {0: 0.25, 1: 0.75}


# ----------------------------------------------------------------------------
# Scoring with stored first-order weights and field embeddings


def stored_model(spark: SparkSession, data_dir: str, model_id: str):
    """Split a stored model into bounded parts read by the driver (bias, numeric
    fields, unknown-token rows: one per field) and per-token rows kept in Spark."""
    w = read_table(spark, data_dir, "model_weights").filter(F.col("model_id") == model_id)
    small = w.filter(F.col("token").isNull()).collect()
    bias = next((r["weight"] for r in small if r["field"] == "__bias__"), 0.0)
    fixed = {r["field"]: (r["weight"], list(r["embedding"] or [])) for r in small if r["field"] != "__bias__"}
    tokens = w.filter(F.col("token").isNotNull()).select("field", "token", "weight", "embedding")
    return bias, fixed, tokens


def with_token_weights(df: DataFrame, tokens: DataFrame, fixed: dict, cols, dim: int) -> DataFrame:
    """Per categorical field: the token's weight and embedding, byte-for-byte match;
    unknown or NULL tokens use the field's row with no token."""
    out = df
    zero = [0.0] * dim
    small = bounded_rows(tokens, DEFAULT_BROADCAST_ROWS) is not None
    for c in cols:
        t = tokens.filter(F.col("field") == c).select(F.col("token").alias(c), F.col("weight").alias(f"_w_{c}"),
                                                      F.col("embedding").alias(f"_e_{c}"))
        out = lookup(out, t, [c], broadcast=small)
        w0, e0 = fixed.get(c, (0.0, zero))
        out = out.withColumn(f"_w_{c}", F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}")).otherwise(F.lit(w0)))
        out = out.withColumn(f"_e_{c}", F.when(F.col(f"_e_{c}").isNotNull(), F.col(f"_e_{c}").cast("array<double>"))
                             .otherwise(F.array(*[F.lit(float(x)) for x in (e0 or zero)])))
    return out


def linear_logit(bias: float, fixed: dict, cols_num, cols_cat) -> F.Column:
    z = F.lit(float(bias))
    for c in cols_num:
        z = z + F.lit(float(fixed.get(c, (0.0, None))[0])) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    for c in cols_cat:
        z = z + F.col(f"_w_{c}")
    return z


def model_ids(spark: SparkSession, data_dir: str) -> list[str]:
    return [r[0] for r in read_table(spark, data_dir, "model_weights", ["model_id"]).distinct().orderBy("model_id").collect()]


def run_linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order logit of each impression under each stored model, without one-hot vectors."""
    df = impressions(spark, data_dir, ["row_id", *NUMERIC, *CATEGORICAL])
    out = None
    for mid in model_ids(spark, data_dir):
        bias, fixed, tokens = stored_model(spark, data_dir, mid)
        scored = with_token_weights(df, tokens, fixed, CATEGORICAL, 4)
        part = scored.select(F.lit(mid).alias("model_id"), "row_id", linear_logit(bias, fixed, NUMERIC, CATEGORICAL).alias("z"))
        out = part if out is None else out.unionByName(part)
    return out


def field_vectors(fixed: dict, dim: int) -> dict:
    return {c: [float(x) for x in (fixed.get(c, (0.0, None))[1] or [0.0] * dim)] for c in NUMERIC}


def embedded_rows(spark: SparkSession, data_dir: str, model_id: str, keep=("row_id",), dim: int = 4):
    df = impressions(spark, data_dir, ["row_id", "part_id", *NUMERIC, *CATEGORICAL])
    bias, fixed, tokens = stored_model(spark, data_dir, model_id)
    scored = with_token_weights(df, tokens, fixed, CATEGORICAL, dim)
    vecs = field_vectors(fixed, dim)
    num_vec = {c: F.array(*[F.lit(v) * F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for v in vecs[c]]) for c in NUMERIC}
    emb = F.array(*[num_vec[c] for c in NUMERIC], *[F.col(f"_e_{c}") for c in CATEGORICAL])
    return scored.select(*keep, emb.alias("emb"), linear_logit(bias, fixed, NUMERIC, CATEGORICAL).alias("z_lin")), num_vec


def run_embed_fields(spark: SparkSession, data_dir: str, model_id: str = "model-a") -> DataFrame:
    """Each impression's field embeddings under a stored model, one row per field."""
    rows, _ = embedded_rows(spark, data_dir, model_id)
    fields = [*NUMERIC, *CATEGORICAL]
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in fields]).alias("field"), F.col("emb").alias("vector"))
    return rows.select("row_id", F.inline(pairs))


# ----------------------------------------------------------------------------
# Scoring with a trained model


def trained_model(spark: SparkSession, data_dir: str, model_dir: str | None) -> training.TrainState:
    """The last checkpoint in ``model_dir``; without one there, a model is trained into it first."""
    model_dir = model_dir or work_path(spark, "train")
    checkpoints = qualified_path(spark, f"{model_dir}/checkpoints")
    if training.latest_checkpoint(checkpoints) is None:
        run_train_interaction_model(spark, data_dir, out_dir=model_dir)
    return training.latest_checkpoint(checkpoints)


def score_impressions(df: DataFrame, state: training.TrainState, keep, components: bool = False, weights: dict = CLASS_WEIGHTS) -> DataFrame:
    """Click probabilities under a reloaded checkpoint, without the shift that its class weights cause.

    Rows without a column ``model`` are scored by the only one, number 0.
    """
    rows = df if "model" in df.columns else df.withColumn("model", F.lit(0))
    return score_rows(apply_inputs(rows, state.inputs, keep), state.dense, state.token_table(df.sparkSession), state.cfg, keep=keep,
                      components=components, shift=math.log(weights[1] / weights[0]))


def run_score_components(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Pooled interaction features, the three logits and the click probability of each impression."""
    df = impressions(spark, data_dir, ["row_id", *NUMERIC, *CATEGORICAL])
    scored = score_impressions(df, trained_model(spark, data_dir, model_dir), ["row_id"], components=True)
    return scored.select("row_id", "pooled", F.col("z_lin").alias("linear_logit"), F.col("z_cin").alias("interaction_logit"),
                         F.col("z_dnn").alias("deep_logit"), "p")


def run_predict_clicks(spark: SparkSession, data_dir: str, model_dir: str | None = None, test_part: int = 7,
                       out_dir: str | None = None) -> DataFrame:
    """Click probability of every impression; the unlabelled day is also written as Id,Predicted."""
    df = impressions(spark, data_dir, ["row_id", "part_id", *NUMERIC, *CATEGORICAL])
    out_dir = out_dir or work_path(spark, "predictions")
    score_impressions(df, trained_model(spark, data_dir, model_dir), ["row_id", "part_id"]).write.parquet(out_dir)
    result = spark.read.parquet(out_dir)
    (result.filter(F.col("part_id") == test_part).dropDuplicates(["row_id"])
           .select(F.col("row_id").alias("Id"), F.col("p").alias("Predicted")).orderBy("Id")
           .write.option("header", True).csv(f"{out_dir}-submission"))
    return result.select("row_id", "part_id", "p")


# ----------------------------------------------------------------------------
# Training


def model_config(inputs: dict, seed: int = 1024, **kw) -> net.ModelConfig:
    some = next(iter(inputs.values()))
    args = dict(SMALL, lr=0.001, l2=1e-3, batch_size=128, seed=seed)
    args.update(kw)
    return net.ModelConfig(n_num=len(some.numeric), n_cat=len(some.categorical), cat_rows=0, **args)


def training_frame(df: DataFrame, inputs: dict, label: str, weights: dict) -> DataFrame:
    """Encoded rows to learn from, with their loss weights."""
    return apply_inputs(sampling.class_weights(df, label, weights).withColumn("label", F.col(label)), inputs, keep=["label", "weight", "_key"])


def start_model(df: DataFrame, numeric, categorical, folder: str, seed: int, **config) -> training.TrainState:
    """Fit the inputs of each ``model`` on its rows and set up its weights."""
    inputs = fit_inputs(df, numeric, categorical)
    return training.initial_state(df, model_config(inputs, seed, **config), inputs, folder, seed)


def cross_validate(df: DataFrame, numeric, categorical, label: str, weights: dict, *, run_id: str, out_dir: str, epochs: int,
                   seed: int = 1024) -> DataFrame:
    """A fresh model for each value of ``fold``, fitted on the other folds and scored on its own.

    All folds are trained side by side.  Inputs, vocabulary and the number of
    epochs come from the training rows of each fold alone.  Returns ``fold``,
    ``train_rows``, ``test_rows``, ``log_loss`` and ``auc_interpolated``; folds
    without rows on one side are left out.
    """
    spark = df.sparkSession
    schema = "fold int, train_rows bigint, test_rows bigint, log_loss double, auc_interpolated double"
    df = df.withColumn("_key", F.xxhash64("row_id"))
    sizes = {r["fold"]: r["count"] for r in df.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    folds = [f for f, n in sorted(sizes.items()) if n < total]
    if not folds:
        return spark.createDataFrame([], schema)
    others = df.withColumn("model", F.explode(F.filter(F.array(*map(F.lit, folds)), lambda m: m != F.col("fold"))))
    state = start_model(others, numeric, categorical, out_dir, seed)
    state = training.train(training_frame(others, state.inputs, label, weights), state, out_dir, epochs=epochs, run_id=run_id, seed=seed)
    held = df.withColumns({"model": F.col("fold"), "label": F.col(label)})
    found = evaluate_models(score_impressions(held, state, ["row_id", "label"], weights=weights))
    return spark.createDataFrame([(f, total - sizes[f], *(found[f] if f not in state.diverged else (sizes[f], None, None))) for f in folds], schema)


def warm_start(spark: SparkSession, state: training.TrainState, stored: DataFrame, folder: str) -> training.TrainState:
    """Take the weights and embeddings of stored tokens where the vocabulary holds them."""
    known = stored.filter(F.col("token").isNotNull()).select(
        token_key(F.col("field"), F.col("token")).alias("token"), F.col("weight").alias("_weight"),
        F.when(F.size("embedding") == state.cfg.dim, F.col("embedding").cast("array<double>")).alias("_embedding"))
    path = qualified_path(spark, f"{folder}/tokens/stored-{uuid.uuid4().hex[:8]}")
    save_table(state.token_table(spark).join(known, "token", "left").select(
        "model", "token", "n", F.coalesce("_weight", "weight").alias("weight"), F.coalesce("_embedding", "embedding").alias("embedding")), path)
    return replace(state, tokens=path)


def fit_or_resume(df: DataFrame, out_dir: str, *, run_id: str, epochs: int, seed: int = 1024, start=None, stop_after: int | None = None,
                  weights: dict = CLASS_WEIGHTS, **config) -> training.TrainState:
    """One model fitted on rows with a label and the log's features, from the last checkpoint in ``out_dir`` or from the beginning.

    ``start(rows)`` gives the first state of a new run.
    """
    df = df.withColumns({"model": F.lit(0), "_key": F.xxhash64("row_id")})
    state = training.latest_checkpoint(qualified_path(df.sparkSession, f"{out_dir}/checkpoints"))
    if state is None:
        state = start(df) if start else start_model(df, NUMERIC, CATEGORICAL, out_dir, seed, **config)
    if state.done:
        return state
    return training.train(training_frame(df, state.inputs, LABEL, weights), state, out_dir, epochs=epochs, run_id=run_id, seed=seed,
                          stop_after=stop_after)


def train_or_resume(spark: SparkSession, data_dir: str, out_dir: str, **args) -> DataFrame:
    """``fit_or_resume`` on the labelled impressions; returns the logged curve, in which each step appears once."""
    df = labelled(impressions(spark, data_dir, ["row_id", "part_id", LABEL, *NUMERIC, *CATEGORICAL]))
    return fit_or_resume(df, out_dir, **args).curve(spark)


def run_train_interaction_model(spark: SparkSession, data_dir: str, epochs: int = 12, seed: int = 1024,
                                out_dir: str | None = None) -> DataFrame:
    """Class-weighted training on labelled impressions; returns the per-step loss and AUC log.

    A run that was stopped goes on from its last checkpoint in ``out_dir``.
    """
    return train_or_resume(spark, data_dir, out_dir or work_path(spark, "train"), run_id="train", epochs=epochs, seed=seed)


def run_resume_training_from_checkpoint(spark: SparkSession, data_dir: str, epochs: int = 3, stop_after: int = 1,
                                        seed: int = 1024, out_dir: str | None = None) -> DataFrame:
    """Finish a stopped run from its last checkpoint; the curve has each step once.

    If ``out_dir`` holds no checkpoint yet, a run that starts from stored weights
    is first trained for ``stop_after`` epochs and stopped.
    """
    out_dir = out_dir or work_path(spark, "resume")
    args = dict(run_id="resume", epochs=epochs, seed=seed)
    if training.latest_checkpoint(qualified_path(spark, f"{out_dir}/checkpoints")) is None:
        stored = read_table(spark, data_dir, "model_weights").filter(F.col("model_id") == "model-a")
        start = lambda rows: warm_start(spark, start_model(rows, NUMERIC, CATEGORICAL, out_dir, seed), stored, out_dir)
        train_or_resume(spark, data_dir, out_dir, start=start, stop_after=stop_after, **args)
    return train_or_resume(spark, data_dir, out_dir, **args)


def evaluate_models(scored: DataFrame, eps: float = 1e-7, thresholds: int = 200) -> dict[int, tuple]:
    """Rows, mean log loss and interpolated binned AUC of each ``model``, from class counts
    per threshold bin (at most ``thresholds + 1`` rows for a model)."""
    y = F.col("label").cast("double")
    bins = scored.groupBy("model", metrics.thresholds_below(F.col("p"), thresholds).alias("k")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
        F.sum(log_loss_term(y, F.col("p"), eps)).alias("loss")).collect()
    found = {}
    for m in {r["model"] for r in bins}:
        pos, neg, loss = np.zeros(thresholds + 1), np.zeros(thresholds + 1), 0.0
        for r in bins:
            if r["model"] == m:
                pos[r["k"]], neg[r["k"]], loss = r["pos"], r["neg"], loss + r["loss"]
        rows, auc = int(pos.sum() + neg.sum()), training.auc_from_bins(pos, neg)[1]
        found[m] = (rows, loss / rows, None if math.isnan(auc) else auc)
    return found


def run_kfold_train_validate(spark: SparkSession, data_dir: str, k: int = 10, epochs: int = 12, seed: int = 1024,
                             out_dir: str | None = None) -> DataFrame:
    """A fresh model per shard fold, fitted with its own statistics and vocabulary;
    held-out log loss and 200-threshold interpolated AUC per fold."""
    df = labelled(impressions(spark, data_dir, ["row_id", "part_id", LABEL, *NUMERIC, *CATEGORICAL]))
    return cross_validate(sampling.with_part_folds(df, "part_id", k), NUMERIC, CATEGORICAL, LABEL, CLASS_WEIGHTS, run_id="kfold",
                          out_dir=out_dir or work_path(spark, "kfold"), epochs=epochs, seed=seed)


def placement_frame(spark: SparkSession, data_dir: str):
    """Placement rows for training: conformed by the record spec (wrong-length
    embeddings excluded), one row per row_id, embeddings spread into numeric fields."""
    from .encoding import resolve_feature_list
    from .ingest import conform_placements, placement_record_spec

    specs = read_table(spark, data_dir, "feature_specs")
    spec = placement_record_spec(specs)
    conformed = conform_placements(placements(spark, data_dir), spec).filter(F.col("reject_reason").isNull())
    df = conformed.dropDuplicates(["row_id"])
    chosen = resolve_feature_list(specs, "placements").collect()
    numeric = [r["name"] for r in chosen if r["role"] == "numeric"]
    categorical = [r["name"] for r in chosen if r["role"] == "categorical"]
    embedded = [(r["name"], r["len"]) for r in chosen if r["role"] == "embedded"]
    spread = []
    for name, length in embedded:
        for i in range(length):
            df = df.withColumn(f"{name}_{i}", F.col(name)[i].cast("double"))
            spread.append(f"{name}_{i}")
    df = df.withColumn("day", utc_date(F.col("served_at")))
    return df, numeric + spread, categorical


def run_kfold_train_placements(spark: SparkSession, data_dir: str, k: int = 10, epochs: int = 12, seed: int = 1024,
                               out_dir: str | None = None) -> DataFrame:
    """Interaction model on the placement dataset, folds by serving day, weights 0.05 / 0.95."""
    df, numeric, categorical = placement_frame(spark, data_dir)
    found = cross_validate(sampling.with_part_folds(df, "day", k), numeric, categorical, PLACEMENT_LABEL, {0: 0.05, 1: 0.95},
                           run_id="placements", out_dir=out_dir or work_path(spark, "kfold-placements"), epochs=epochs, seed=seed)
    return found.drop("train_rows")


# ----------------------------------------------------------------------------
# Library baselines: hashed logistic regression and boosted trees


def hashed_vector(df: DataFrame, cols, size: int, out: str = "hashed") -> DataFrame:
    """Sparse binary vector of the buckets that a row's ``field=value`` texts hit (numeric values hashed as text)."""
    from pyspark.ml.feature import Binarizer, FeatureHasher

    texts = df.withColumns({c: F.col(c).cast("string") for c in cols})
    counted = FeatureHasher(inputCols=list(cols), outputCol="_counted", numFeatures=size).transform(texts)
    return Binarizer(threshold=0.5, inputCol="_counted", outputCol=out).transform(counted).drop("_counted")


def positive_probability(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return df.withColumn("p", vector_to_array("probability")[1])


def shard_fold_frames(spark: SparkSession, data_dir: str, k: int):
    df = labelled(impressions(spark, data_dir, ["row_id", "part_id", LABEL, *NUMERIC, *CATEGORICAL]))
    df = sampling.with_part_folds(df, "part_id", k)
    sizes = {r["fold"]: r["n"] for r in df.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    return df, [f for f in sorted(sizes) if 0 < sizes[f] < total]


def run_hashed_logistic(spark: SparkSession, data_dir: str, size: int = 1000, k: int = 10,
                        regs: tuple = (0.1, 0.3, 1.0)) -> DataFrame:
    """Logistic regression on all columns hashed as categoricals, cross-validated over shard folds.

    The penalty is chosen for each fold on another fold that trains, never on the
    one held out.  Features are not standardised, which would inflate rare buckets.
    """
    from pyspark.ml.classification import LogisticRegression

    df, folds = shard_fold_frames(spark, data_dir, k)
    data = hashed_vector(df, [*NUMERIC, *CATEGORICAL], size).select("row_id", "fold", LABEL, "hashed").cache()

    def loss(reg: float, train: DataFrame, test: DataFrame):
        model = LogisticRegression(featuresCol="hashed", labelCol=LABEL, regParam=reg, maxIter=50, standardization=False).fit(train)
        return metrics.log_loss(positive_probability(model.transform(test)), LABEL, "p", 1e-7).first()

    results = []
    for i, fold in enumerate(folds):
        train, test = data.filter(F.col("fold") != fold), data.filter(F.col("fold") == fold)
        reg = regs[-1]
        if len(folds) > 2:
            inner = folds[i - 1]
            tried = {r: loss(r, train.filter(F.col("fold") != inner), train.filter(F.col("fold") == inner))["log_loss"] for r in regs}
            reg = min(tried, key=tried.get)
        ll = loss(reg, train, test)
        results.append((fold, ll["rows"], ll["log_loss"]))
    data.unpersist()
    return spark.createDataFrame(results, "fold int, test_rows bigint, log_loss double")


def run_boosted_trees(spark: SparkSession, data_dir: str, hash_size: int = 1000, k: int = 10, iterations: int = 20,
                      depth: int = 2, leaf_rows: int = 200, step: float = 0.05) -> DataFrame:
    """Boosted trees on filled numerics (``numeric``) and with hashed categoricals
    (``hashed``, ``hash_size`` buckets), cross-validated over shard folds.  Fills come from all stored rows."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    df, folds = shard_fold_frames(spark, data_dir, k)
    stored = impressions(spark, data_dir, ["row_id", "part_id", LABEL, *NUMERIC, *CATEGORICAL])
    fold_of = df.select("part_id", "fold").distinct()  # one row per shard
    filled = filled_records(stored).drop("fold", LABEL)
    raw = df.select("row_id", LABEL, *CATEGORICAL).dropDuplicates(["row_id"])
    filled = filled.drop(*CATEGORICAL).join(raw, "row_id")
    filled = hashed_vector(filled.join(F.broadcast(fold_of), "part_id"), CATEGORICAL, hash_size)
    num_vec = VectorAssembler(inputCols=list(NUMERIC), outputCol="numeric").transform(filled)
    both = VectorAssembler(inputCols=["numeric", "hashed"], outputCol="both").transform(num_vec)
    data = both.select("row_id", "fold", LABEL, "numeric", "both").cache()
    results = []
    for variant, col in (("numeric", "numeric"), ("hashed", "both")):
        for fold in folds:
            gbt = GBTClassifier(featuresCol=col, labelCol=LABEL, maxIter=iterations, maxDepth=depth,
                                minInstancesPerNode=leaf_rows, stepSize=step, seed=1024)
            model = gbt.fit(data.filter(F.col("fold") != fold))
            scored = positive_probability(model.transform(data.filter(F.col("fold") == fold)))
            ll = metrics.log_loss(scored, LABEL, "p", 1e-7).first()
            results.append((fold, variant, ll["rows"], ll["log_loss"]))
    data.unpersist()
    return spark.createDataFrame(results, "fold int, variant string, test_rows bigint, log_loss double")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return.

LINEAR_SCORE_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM impression_log),
models AS (SELECT DISTINCT model_id FROM model_weights),
num AS (SELECT rid, row_id, field, CAST(v AS DOUBLE) AS v FROM
        (SELECT * FROM (SELECT rid, row_id, {", ".join(NUMERIC)} FROM rows)
         UNPIVOT INCLUDE NULLS (v FOR field IN ({", ".join(NUMERIC)})))),
cat AS (SELECT * FROM (SELECT rid, row_id, {", ".join(CATEGORICAL)} FROM rows)
        UNPIVOT INCLUDE NULLS (token FOR field IN ({", ".join(CATEGORICAL)}))),
num_part AS (SELECT m.model_id, num.rid, sum(w.weight * coalesce(num.v, 0)) AS z
             FROM num, models m JOIN model_weights w ON w.model_id = m.model_id AND w.token IS NULL
             WHERE w.field = num.field GROUP BY ALL),
cat_part AS (SELECT m.model_id, cat.rid,
                    sum(coalesce(k.weight, u.weight)) AS z
             FROM cat CROSS JOIN models m
             LEFT JOIN model_weights k ON k.model_id = m.model_id AND k.field = cat.field AND k.token = cat.token
             LEFT JOIN model_weights u ON u.model_id = m.model_id AND u.field = cat.field AND u.token IS NULL
             GROUP BY ALL),
bias AS (SELECT model_id, weight FROM model_weights WHERE field = '__bias__')
SELECT r.model_id, rows.row_id, bias.weight + coalesce(n.z, 0) + coalesce(c.z, 0) AS z
FROM (SELECT m.model_id, rows.rid FROM models m, rows) r
JOIN rows ON rows.rid = r.rid
JOIN bias ON bias.model_id = r.model_id
LEFT JOIN num_part n ON n.model_id = r.model_id AND n.rid = r.rid
LEFT JOIN cat_part c ON c.model_id = r.model_id AND c.rid = r.rid
"""
