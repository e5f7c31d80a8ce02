"""Behaviour clusters, a ban classifier, and checks of rules against review verdicts.

Model fitting uses Spark ML, so data stays distributed; only fixed-size results
(column statistics, k cluster centres, model coefficients) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.sources.workspace import new_run_dir

BEHAVIOUR_COLUMNS = ("avg_accuracy", "avg_reaction_time_ms", "avg_movement_speed", "avg_headshot_ratio")
CLASSIFIER_FEATURES = (
    "total_events", "total_kills", "total_deaths", "kd_ratio", "avg_accuracy", "avg_reaction_time_ms",
    "avg_movement_speed", "avg_headshot_ratio", "max_accuracy", "min_reaction_time_ms",
    "max_movement_speed", "total_anomalies", "risk_score",
)


# -------------------------------------------------------------- verdicts


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Each player's standing verdict: the review with the latest ``reviewed_at`` (ties: highest case id)."""
    latest = verdicts.groupBy("player_id").agg(
        F.max_by(F.col("verdict"), F.struct("reviewed_at", "case_id")).alias("verdict")
    )
    return latest


def risk_score_calibration(features: DataFrame, verdicts: DataFrame, band: float = 0.5) -> DataFrame:
    """Ban rate per band of a player's highest daily risk, over players banned or cleared."""
    decided = latest_verdicts(verdicts).where(F.col("verdict").isin("banned", "cleared"))
    peak = (
        features.where(F.col("risk_score").isNotNull() & F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.max("risk_score").alias("max_risk"))
    )
    joined = peak.join(decided, "player_id", "inner").select(
        # NaN and infinite risks are bands of their own.
        F.when(F.abs("max_risk") < F.lit(float("inf")), (F.floor(F.col("max_risk") / F.lit(band)) * F.lit(band)).cast("double"))
        .otherwise(F.col("max_risk"))
        .alias("bucket"),
        (F.col("verdict") == "banned").alias("is_banned"),
    )
    return joined.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("is_banned")).alias("banned"),
        (F.count_if(F.col("is_banned")) / F.count(F.lit(1))).alias("ban_rate"),
    )


def rule_precision_by_verdict(anomalies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per anomaly type and standing verdict: flagged players and their anomaly rows.

    Players never reviewed count as 'unreviewed'; reviewed players never flagged
    appear under anomaly type 'none' with 0 anomalies.
    """
    standing = latest_verdicts(verdicts)
    flagged = (
        anomalies.where(F.col("player_id").isNotNull())
        .groupBy("anomaly_type", "player_id")
        .agg(F.count(F.lit(1)).alias("anomalies"))
    )
    typed = flagged.join(standing, "player_id", "left").select(
        "anomaly_type", "player_id", F.coalesce(F.col("verdict"), F.lit("unreviewed")).alias("verdict"), "anomalies"
    )
    flagged_players = flagged.select("player_id").distinct()
    never = standing.join(flagged_players, "player_id", "left_anti").select(
        F.lit("none").alias("anomaly_type"), "player_id", "verdict", F.lit(0).cast("long").alias("anomalies")
    )
    return typed.unionByName(never).groupBy("anomaly_type", "verdict").agg(
        F.count(F.lit(1)).alias("players"), F.sum("anomalies").cast("long").alias("anomalies")
    )


# -------------------------------------------------------------- clustering


@dataclass
class ClusterResult:
    assignments: DataFrame
    centres: list[list[float]]
    iterations: int


def _standardise(df: DataFrame, cols: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out_cols = []
    exprs = []
    for c in cols:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        scale = std if std else 1.0
        exprs.append(((F.col(c) - F.lit(mean)) / F.lit(scale)).alias(f"z_{c}"))
        out_cols.append(f"z_{c}")
    return df.select("*", *exprs), out_cols


def _sq_dist(cols: list[str], centre: list[float]) -> Column:
    total = None
    for c, v in zip(cols, centre):
        term = F.pow(F.col(c) - F.lit(float(v)), 2)
        total = term if total is None else total + term
    return total


def _nearest(cols: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties)."""
    best = F.lit(0)
    best_d = _sq_dist(cols, centres[0])
    for i in range(1, len(centres)):
        d = _sq_dist(cols, centres[i])
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_fixed_point(
    df: DataFrame,
    cols: list[str],
    k: int,
    seed: int = 7,
) -> ClusterResult:
    """k-means run to a fixed point: every centre is the mean of its members and every row's centre is nearest.

    Spark ML's k-means|| gives the start; Lloyd steps then continue until no
    assignment changes, or until centres repeat, which rounding alone can cause.  Each step is one distributed aggregation returning k
    centres; an emptied cluster is reseeded at the row farthest from its centre.
    """
    # Every Lloyd step rescans the rows; keep them cached (recomputed from source if an executor is lost).
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    assembled = VectorAssembler(inputCols=cols, outputCol="_features").transform(df)
    # Spark ML iterates cheaply until centres stop moving; the loop below then confirms
    # (or reaches) the exact fixed point with as few extra passes as possible.
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=200, tol=0.0).fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    iterations, seen = 0, set()
    while True:
        iterations += 1
        assigned = df.select("*", _nearest(cols, centres).alias("_c"))
        means = assigned.groupBy("_c").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(c) for c in centres]
        present = set()
        for row in means:
            new[row["_c"]] = [float(row[c]) for c in cols]
            present.add(row["_c"])
        missing = [i for i in range(k) if i not in present]
        if missing:
            own = F.element_at(
                F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres]), F.col("_c") + 1
            )
            spread = None
            for i, c in enumerate(cols):
                term = F.pow(F.col(c) - F.element_at(own, i + 1), 2)
                spread = term if spread is None else spread + term
            far = assigned.select(*cols, spread.alias("_d")).orderBy(F.desc("_d")).limit(len(missing)).collect()
            for i, row in zip(missing, far):
                new[i] = [float(row[c]) for c in cols]
        changed = assigned.where(F.col("_c") != _nearest(cols, new)).limit(1).count()
        centres = new
        state = tuple(map(tuple, centres))
        if (changed == 0 and not missing) or state in seen:
            break
        seen.add(state)
    df.unpersist()
    final = df.select("*", _nearest(cols, centres).alias("cluster"))
    return ClusterResult(final, centres, iterations)


def behaviour_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster player-days by standardised aim and movement averages; distance to the assigned centre."""
    cols = BEHAVIOUR_COLUMNS
    usable = features
    for c in cols:
        usable = usable.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    usable = usable.select("feature_date", "player_id", *cols)
    points = usable.select(*cols).distinct().limit(k).count()
    if 0 < points < k:
        raise ValueError(f"{k} clusters need at least {k} distinct player-days; there are {points}")
    if not points:
        return usable.select(
            "feature_date", "player_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
        ).limit(0)
    standard, zcols = _standardise(usable, cols)
    result = kmeans_fixed_point(standard, zcols, k, seed)
    centre_arr = F.array(*[F.array(*[F.lit(v) for v in c]) for c in result.centres])
    own = F.element_at(centre_arr, F.col("cluster") + 1)
    dist = None
    for i, c in enumerate(zcols):
        term = F.pow(F.col(c) - F.element_at(own, i + 1), 2)
        dist = term if dist is None else dist + term
    return result.assignments.select(
        "feature_date", "player_id", F.col("cluster").cast("int").alias("cluster"), F.sqrt(dist).alias("distance")
    )


# -------------------------------------------------------------- classifier


def labelled_player_days(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Player-days of banned (label 1) or cleared (label 0) players, missing features as 0."""
    standing = latest_verdicts(verdicts).where(F.col("verdict").isin("banned", "cleared"))
    joined = features.join(standing, "player_id", "inner")
    return joined.select(
        "feature_date", "player_id",
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in CLASSIFIER_FEATURES],
        (F.col("verdict") == "banned").cast("double").alias("label"),
    )


def _test_split(df: DataFrame, test_fraction: float) -> tuple[DataFrame, DataFrame]:
    """Hold out about ``test_fraction`` of the players of each label, chosen by a hash of the player id.

    Split by player so a player's days never sit on both sides, and within each
    label so both outcomes are trained on whenever both occur.  The ranking runs
    over the labelled players only (one row each), a small set beside the days.
    """
    players = df.select("player_id", "label").distinct()
    order = Window.partitionBy("label").orderBy(F.xxhash64("player_id"), "player_id")
    ranked = players.select("player_id", (F.percent_rank().over(order) >= F.lit(1.0 - test_fraction)).alias("_test"))
    marked = df.join(ranked, "player_id", "inner")
    return marked.where(~F.col("_test")).drop("_test"), marked.where(F.col("_test")).drop("_test")


def train_cheat_classifier(features: DataFrame, verdicts: DataFrame, test_fraction: float = 0.25):
    """Fit a logistic regression from player-day features to the standing ban verdict.

    Returns the fitted pipeline pieces and a metrics DataFrame (held-out AUC and
    accuracy, row counts, coefficients).
    """
    spark = features.sparkSession
    data = labelled_player_days(features, verdicts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembler = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="features")
        train, test = _test_split(assembler.transform(data), test_fraction)
        labels = {r[0] for r in train.select("label").distinct().collect()}
        if len(labels) < 2:
            # Without both outcomes among the training players there is nothing to learn.
            counts = [("train_rows", float(train.count())), ("test_rows", float(test.count()))]
            return assembler, None, spark.createDataFrame(counts, "metric string, value double")
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, standardization=True)
        # A fitted model holds its training summary and, through it, the session, which Spark cannot
        # send to tasks once the session has observed a query; the stored model has neither.
        path = new_run_dir(spark, "cheat-model")
        lr.fit(train).save(path)
        model = LogisticRegressionModel.load(path)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
        summary = scored.agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")
        ).first()
        train_rows = train.count()
    finally:
        data.unpersist()
    rows = [("train_rows", float(train_rows)), ("test_rows", float(summary["n"])),
            ("test_auc", float(auc)), ("test_accuracy", float(summary["acc"] or 0.0)),
            ("intercept", float(model.intercept))]
    rows += [(f"coef_{c}", float(v)) for c, v in zip(CLASSIFIER_FEATURES, model.coefficients.toArray())]
    metrics = spark.createDataFrame(rows, "metric string, value double")
    return assembler, model, metrics


def score_player_days(features: DataFrame, assembler: VectorAssembler, model) -> DataFrame:
    """Every player-day with its rule-based risk score and the model's ban probability (NULL without a model)."""
    if model is None:
        return features.select(
            "feature_date", "player_id", "risk_score", F.lit(None).cast("double").alias("cheat_probability")
        )
    prepared = features.select(
        "*",
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"_f_{c}") for c in CLASSIFIER_FEATURES],
    )
    local = VectorAssembler(inputCols=[f"_f_{c}" for c in CLASSIFIER_FEATURES], outputCol=model.getFeaturesCol())
    scored = model.transform(local.transform(prepared))
    return scored.select(
        "feature_date", "player_id", "risk_score",
        vector_to_array("probability")[1].alias("cheat_probability"),
    )


def verdict_lead_time(anomalies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per player whose standing verdict is a ban: first flag, ban review time, lead time and flags before the ban.

    ``lead_days`` is the ban review time minus the first flagged event time, in
    days (NULL when the player was never flagged); ``anomalies_before_ban``
    counts anomaly rows with an event time at or before the ban review.
    """
    standing = verdicts.groupBy("player_id").agg(
        F.max_by(F.struct("verdict", "reviewed_at"), F.struct("reviewed_at", "case_id")).alias("v")
    )
    banned = standing.where(F.col("v.verdict") == "banned").select("player_id", F.col("v.reviewed_at").alias("banned_at"))
    flags = anomalies.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull()).join(
        banned, "player_id", "inner"
    )
    per_player = flags.groupBy("player_id").agg(
        F.min("event_time").alias("first_flagged"),
        F.count_if(F.col("event_time") <= F.col("banned_at")).alias("anomalies_before_ban"),
    )
    out = banned.join(per_player, "player_id", "left")
    lead = (F.unix_micros("banned_at") - F.unix_micros("first_flagged")) / F.lit(86_400_000_000.0)
    return out.select(
        "player_id", "first_flagged", "banned_at", lead.alias("lead_days"),
        F.coalesce(F.col("anomalies_before_ban"), F.lit(0)).alias("anomalies_before_ban"),
    )
