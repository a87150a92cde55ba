"""Forecasts of a game's winner from what is known before its first move.

Games are split by time: a model learns from the earlier ones and is tested on
the later ones, as it would be used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kingside.operators import evaluation
from kingside.operators.prepare import with_time_control
from kingside.plans.exploration import raw_games
from kingside.plans.histories import DAY_MILLIS, RESULTS, latest_games, players_records
from kingside.session import cut_lineage, new_output_dir
from kingside.sources.sink import write_result

TRAIN_SHARE = 0.7
#: Ratings and time controls beyond these are typing errors or too rare to learn from.
RATINGS, MINUTES, INCREMENTS = (600, 3000), (0, 180), (0, 180)


def before_cut(games: DataFrame, share: float, order: tuple[str, str] = ("start", "id")) -> Column:
    """Whether a game is among the first ``share`` of all, rounded down, by start and id.

    Games are counted per day; only those of the day that holds the boundary are ranked.
    """
    start, key = order
    day = F.floor(F.col(start) / DAY_MILLIS)
    days = games.groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    total = days.agg(F.sum("n")).first()[0] or 0
    wanted = int(total * share)
    if not wanted:
        return F.lit(False)
    so_far = F.sum("n").over(Window.orderBy("day"))
    last = days.select("day", "n", so_far.alias("so_far")).where(F.col("so_far") >= wanted).orderBy("day").first()
    place = wanted - (last.so_far - last.n)
    edge = games.where(day == last.day).select(F.struct(start, key).alias("place"), F.row_number().over(Window.orderBy(start, key)).alias("nth"))
    edge = edge.where(F.col("nth") == place).first().place
    return F.struct(start, key) <= F.struct(F.lit(edge[0]), F.lit(edge[1]))


def _features() -> dict[str, Column]:
    """Numbers without NULLs; what is missing takes a middle value and, where that is common, a mark of its own."""

    def within(c: str, bounds: tuple[int, int], missing: float) -> Column:
        return F.coalesce(F.least(F.greatest(F.col(c).cast("double"), F.lit(float(bounds[0]))), F.lit(float(bounds[1]))), F.lit(missing))

    white, black = (within(f"{s}_rating", RATINGS, 1500.0) for s in ("white", "black"))
    known = F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull()
    gap = F.when(known, white - black).otherwise(0.0)
    form = {s: F.coalesce(F.col(f"{s}_score"), F.lit(0.5)) for s in ("white", "black")}
    played = {s: F.log1p(F.coalesce(F.col(f"{s}_games"), F.lit(0)).cast("double")) for s in ("white", "black")}
    return {
        "gap": gap,
        "wide_gap": F.abs(gap),
        "level": (white + black) / 2,
        "form_gap": form["white"] - form["black"],
        # A score says more the more games it comes from.
        "sure_form_gap": (form["white"] - 0.5) * played["white"] - (form["black"] - 0.5) * played["black"],
        "white_played": played["white"],
        "black_played": played["black"],
        "is_rated": F.coalesce(F.col("rated"), F.lit(True)).cast("double"),
        "minutes": F.log1p(within("fix_time", MINUTES, 10.0)),
        "increment": F.log1p(within("variable_time", INCREMENTS, 0.0)),
    }


def forecast(games: DataFrame, output_dir: str) -> DataFrame:
    """(id, actual, predicted, p_white, p_black, p_draw) of the later games, by a model trained on the earlier ones.

    Writes the metric report and the model under ``output_dir``. Without an
    earlier game to learn from, all outcomes are equally likely.
    """
    latest = with_time_control(latest_games(games)).where(F.col("start").isNotNull() & F.col("winner").isin(*RESULTS))
    known = latest.select("id", "start", F.col("winner").alias("actual"), "rated", "white_rating", "black_rating", "fix_time", "variable_time")
    rows = known.join(players_records(games), "id", "left")
    label = F.array_position(F.array(*map(F.lit, RESULTS)), F.col("actual")) - 1
    rows = cut_lineage(rows.select("id", "start", "actual", label.cast("double").alias("label"), *[c.alias(name) for name, c in _features().items()]))
    earlier = before_cut(rows, TRAIN_SHARE)
    train, test = rows.where(earlier), rows.where(~earlier)
    if train.isEmpty():
        chances = [F.lit(1 / len(RESULTS))] * len(RESULTS)
        scored = test
    else:
        steps = [VectorAssembler(inputCols=list(_features()), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True)]
        model = Pipeline(stages=[*steps, LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50)]).fit(train)
        model.write().save(f"{output_dir}/model")
        scored = model.transform(test).withColumn("chances", vector_to_array("probability"))
        # An outcome that no earlier game had may lack its place at the end.
        chances = [F.coalesce(F.get("chances", F.lit(i)), F.lit(0.0)) for i in range(len(RESULTS))]
    named = scored.select("id", "actual", *[c.alias(f"p_{r}") for r, c in zip(RESULTS, chances)])
    best = F.array_max(F.array(*[F.struct(F.col(f"p_{r}").alias("p"), F.lit(r).alias("name")) for r in RESULTS]))["name"]
    write_result(named.select("id", "actual", best.alias("predicted"), *[f"p_{r}" for r in RESULTS]), f"{output_dir}/forecasts")
    found = games.sparkSession.read.parquet(f"{output_dir}/forecasts")
    write_result(evaluation.metric_report(evaluation.confusion_cells(found, "actual", "predicted")), f"{output_dir}/metrics")
    return found


def forecast_winner(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Who wins the latest 30% of the games, forecast before their first move."""
    return forecast(raw_games(spark, folder), output_dir or new_output_dir(spark, "forecast_winner"))
