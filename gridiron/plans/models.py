"""Supervised models on quarterback stat lines (MLlib).

Both models train on seasons up to a cut-off and score the later seasons, so
the held-out rows are never seen in training.  Features are built with
built-in expressions; MLlib fits the models with distributed passes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number
from gridiron.plans.inputs import current

KEY = ["player_id", "season", "season_type", "week", "game_date"]
LAST_TRAINING_SEASON = 2018


#: Training rows in one partition, at least, unless there are fewer than two partitions per core.
PARTITION_ROWS = 500_000


def _fit(pipe: Pipeline, training: DataFrame):
    """Fit with the training rows persisted for the fit's passes, then release them.

    In each pass of a forest, every partition sends its sums for all nodes of
    all trees, however few rows it has.  So the rows are fitted in few, larger partitions.
    """
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        partitions = max(2 * training.sparkSession.sparkContext.defaultParallelism, -(-training.count() // PARTITION_ROWS))
        return pipe.fit(training.coalesce(partitions) if training.rdd.getNumPartitions() > partitions else training)
    finally:
        training.unpersist()


def _played_qb(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return current(spark, root, "qb_game_logs", ["games_played", *columns]).where(F.col("games_played") == 1)


def outcome_classifier(spark: SparkSession, root: str, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """Chance that the QB's team won, from the QB's stat line (logistic regression).

    Features: yards, touchdowns, interceptions, sacks, completion rate, yards
    per attempt, rushing yards and touchdowns, fumbles lost, the file's
    passer rating, and whether the game was at home.  Missing numbers become
    0 with a flag column, so no row is dropped.
    """
    df = _played_qb(spark, root, [
        "outcome", "home_or_away", "passing_yards", "td_passes", "ints", "sacks", "passes_attempted",
        "passes_completed", "rushing_yards", "rushing_tds", "fumbles_lost", "passer_rating",
    ]).where(F.col("outcome").isin("W", "L"))
    stats = {
        "py": number(df, "passing_yards"),
        "td": number(df, "td_passes"),
        "ints": number(df, "ints"),
        "sacks": number(df, "sacks"),
        "att": number(df, "passes_attempted"),
        "cmp": number(df, "passes_completed"),
        "ry": number(df, "rushing_yards"),
        "rtd": number(df, "rushing_tds"),
        "fl": number(df, "fumbles_lost"),
        "rating": number(df, "passer_rating", integer=False),
    }
    feats = {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in stats.items()}
    feats["cmp_rate"] = F.coalesce(F.try_divide(stats["cmp"].cast("double"), stats["att"].cast("double")), F.lit(0.0))
    feats["ypa"] = F.coalesce(F.try_divide(stats["py"].cast("double"), stats["att"].cast("double")), F.lit(0.0))
    feats["home"] = (F.lower(F.trim(F.col("home_or_away"))) == "home").cast("double")
    feats["missing"] = F.when(stats["py"].isNull() | stats["td"].isNull() | stats["ints"].isNull(), 1.0).otherwise(0.0)
    names = list(feats)
    rows = df.select(
        *KEY, (F.col("outcome") == "W").cast("int").alias("label"), *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in feats.items()]
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
        ]
    )
    model = _fit(pipe, rows.where(F.col("season") <= last_training_season))
    scored = model.transform(rows.where(F.col("season") > last_training_season))
    return scored.select(*KEY, "label", vector_to_array("probability")[1].alias("p_win"))


def passer_rating_model(spark: SparkSession, root: str, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """Predict the file's passer rating from the four per-attempt ratios.

    The rating is a clamped, so not a linear, combination of them; a forest of
    regression trees learns its shape from the training seasons.
    """
    df = _played_qb(spark, root, [
        "passes_attempted", "passes_completed", "passing_yards", "td_passes", "ints", "passer_rating",
    ])
    att = number(df, "passes_attempted").cast("double")
    parts = {
        "cmp": number(df, "passes_completed").cast("double"),
        "yds": number(df, "passing_yards").cast("double"),
        "td": number(df, "td_passes").cast("double"),
        "ints": number(df, "ints").cast("double"),
    }
    actual = number(df, "passer_rating", integer=False)
    base = df.select(
        *KEY, att.alias("att"), actual.alias("actual"), *[c.alias(n) for n, c in parts.items()]
    ).where((F.col("att") > 0) & F.col("actual").isNotNull())
    base = base.dropna(subset=list(parts))
    ratios = {n: F.col(n) / F.col("att") for n in parts}

    feats = {f"{n}_rate": r for n, r in ratios.items()}
    rows = base.select(*KEY, "actual", *[c.alias(n) for n, c in feats.items()])
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feats), outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol="actual", predictionCol="predicted", numTrees=30, maxDepth=10, seed=0),
        ]
    )
    model = _fit(pipe, rows.where(F.col("season") <= last_training_season))
    return model.transform(rows.where(F.col("season") > last_training_season)).select(*KEY, "actual", "predicted")


def passing_yards_projection(spark: SparkSession, root: str, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """Project passing yards before the game from the player's earlier games and the line-up.

    Whether the player starts says most, so the forest also sees the means of
    earlier games with the same role (starter or not) and of the last year.
    Earlier means an earlier date: games on the same day do not see each other.
    ``prior_games`` and ``prior_mean`` cover all earlier games; the mean is
    NULL for a first game.  Windows span one player's career.
    """
    df = _played_qb(spark, root, ["passing_yards", "games_started", "home_or_away"])
    df = df.select(
        *KEY,
        number(df, "passing_yards").alias("actual"),
        (F.coalesce("games_started", F.lit(0)) > 0).cast("int").alias("starts"),
        F.coalesce((F.lower(F.trim("home_or_away")) == "home").cast("int"), F.lit(0)).alias("home"),
        F.unix_date("game_date").alias("day"),
    ).where("actual IS NOT NULL AND game_date IS NOT NULL")
    earlier = Window.partitionBy("player_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    last_year = Window.partitionBy("player_id").orderBy("day").rangeBetween(-365, -1)
    as_starter, as_backup = F.when(F.col("starts") == 1, F.col("actual")), F.when(F.col("starts") == 0, F.col("actual"))
    rows = df.select(
        *KEY, "actual", "starts", "home",
        F.count("actual").over(earlier).alias("prior_games"),
        F.avg("actual").over(earlier).alias("prior_mean"),
        F.when(F.col("starts") == 1, F.avg(as_starter).over(earlier)).otherwise(F.avg(as_backup).over(earlier)).alias("role_mean"),
        F.when(F.col("starts") == 1, F.avg(as_starter).over(last_year)).otherwise(F.avg(as_backup).over(last_year)).alias("recent_mean"),
    )
    unknown = F.lit(-100.0)  # below any mean, so a tree can tell it apart
    features = rows.withColumns({
        "f_games": F.col("prior_games").cast("double"),
        "f_prior": F.coalesce("prior_mean", unknown),
        "f_role": F.coalesce("role_mean", "prior_mean", unknown),
        "f_recent": F.coalesce("recent_mean", "role_mean", "prior_mean", unknown),
        "f_preseason": F.coalesce((F.col("season_type") == "Preseason").cast("double"), F.lit(0.0)),
    })
    names = ["starts", "home", "f_games", "f_prior", "f_role", "f_recent", "f_preseason"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol="actual", predictionCol="predicted", numTrees=30, maxDepth=7, featureSubsetStrategy="all", subsamplingRate=0.5, seed=0),
        ]
    )
    model = _fit(pipe, features.where(F.col("season") <= last_training_season))
    scored = model.transform(features.where(F.col("season") > last_training_season))
    return scored.select(*KEY, "actual", "prior_games", "prior_mean", "predicted")
