"""Model-input jobs: dictionaries, encoding, assembly, splitting, folds and evaluation tables.

The label of the composite-outcome model is ``Target``; the winner model uses
``winner`` with ``Target`` dropped. The evaluation jobs score a stand-in
prediction computed from the rating gap, so every metric can be checked
exactly without a trained model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kingside.operators import encoding, evaluation, sampling
from kingside.operators.prepare import PREPARED_GAMES_SQL
from kingside.operators.profiling import with_position
from kingside.plans.exploration import prepared_games
from kingside.schema import FEATURE_SLOTS

SPLIT_FRACTION = 0.7
SPLIT_SALT = "split"
FOLD_SALT = "fold"
NUM_FOLDS = 5
TUPLE_COLUMNS = [*FEATURE_SLOTS, "label"]


@dataclass
class ModelInputs:
    """Everything derived from the prepared games for one label."""

    label_column: str
    prepared: DataFrame
    indexer: PipelineModel
    dictionary: DataFrame
    indexed: DataFrame
    rows: DataFrame  # id, eight slots, label
    class_names: list[str]
    opening_codes: list[str]


def model_inputs(prepared: DataFrame, label_column: str = "Target") -> ModelInputs:
    """Index the label and opening code, then assemble the eight slots.

    For the winner model ``Target`` is dropped first: it contains the winner.
    """
    other = "winner" if label_column == "Target" else "Target"
    source = prepared.drop(other)
    indexer, dictionary, labels = encoding.fit_indexer(source, [label_column, "opening_eco"])
    indexed = encoding.index_categories(source, indexer)
    rows = encoding.assemble_slots(indexed, f"{label_column}_", key="id")
    return ModelInputs(label_column, prepared, indexer, dictionary, indexed, rows, labels[0], labels[1])


def target_inputs(spark: SparkSession, folder: str) -> ModelInputs:
    """Model inputs for the composite outcome label."""
    return model_inputs(prepared_games(spark, folder), "Target")


def split(inputs: ModelInputs) -> tuple[DataFrame, DataFrame]:
    """(train, test) with a hashed 70% stratified sample and the set-difference rest."""
    return sampling.train_test_split(
        inputs.rows, "label", TUPLE_COLUMNS, fraction=SPLIT_FRACTION, key="id", salt=SPLIT_SALT
    )


# ---------------------------------------------------------------- queries


def outcome_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Value-to-index dictionaries of the composite outcome and the opening code."""
    return encoding.category_dictionary(prepared_games(spark, folder), ["Target", "opening_eco"])


def indexed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared games with the outcome and opening code replaced by their indices."""
    inputs = target_inputs(spark, folder)
    return inputs.indexed.select("id", "Target", "Target_", "opening_eco", "opening_eco_")


def outcome_labels_as_float(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome index as a single-precision label."""
    inputs = target_inputs(spark, folder)
    return inputs.indexed.select("id", "Target", F.col("Target_").cast("float").alias("label"))


def decoded_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome indices turned back into names with the fitted dictionary."""
    inputs = target_inputs(spark, folder)
    decoded = encoding.decode(inputs.indexed, "Target_", inputs.class_names, name="name")
    return decoded.select("id", "Target_", "name")


def assembled_outcome_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model-input slots and the label of every complete prepared game."""
    return target_inputs(spark, folder).rows


def stratified_outcome_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 70% sample of every outcome class of the prepared games."""
    return sampling.stratified_sample(prepared_games(spark, folder), "Target", SPLIT_FRACTION, key="id", salt=SPLIT_SALT)


def held_out_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct model inputs equal to no training row: the test side of the split."""
    return split(target_inputs(spark, folder))[1]


def outcome_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows (repeats kept) and de-duplicated test rows, with their role."""
    train, test = split(target_inputs(spark, folder))
    return train.select(F.lit("train").alias("role"), *TUPLE_COLUMNS).unionByName(
        test.select(F.lit("test").alias("role"), *TUPLE_COLUMNS)
    )


def outcome_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The fold (0-4) of every training row, from a hash of its id."""
    train, _ = split(target_inputs(spark, folder))
    return sampling.with_folds(train, NUM_FOLDS, key="id", salt=FOLD_SALT).select("id", "label", "fold")


# ---------------------------------------------------------------- evaluation


def rating_gap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared games scored by a stand-in rule: the higher rating wins, a gap of 10 or less draws."""
    p = prepared_games(spark, folder).where(
        F.col("winner").isNotNull() & F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull()
    )
    gap = F.col("white_rating") - F.col("black_rating")
    prediction = F.when(F.abs(gap) <= 10, "draw").when(gap > 0, "white").otherwise("black")
    return p.select("id", F.col("winner").alias("label"), prediction.alias("prediction"))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_cells(rating_gap_rows(spark, folder))


def rating_gap_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the winner against the rating-gap stand-in prediction."""
    return _cells(spark, folder)


def rating_gap_confusion_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The rating-gap confusion matrix divided by its row sums."""
    return evaluation.normalized_cells(_cells(spark, folder))


def rating_gap_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the rating-gap stand-in prediction."""
    return evaluation.accuracy(_cells(spark, folder))


def rating_gap_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of every class under the rating-gap stand-in prediction."""
    return evaluation.precision_by_class(_cells(spark, folder))


def rating_gap_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of every class under the rating-gap stand-in prediction."""
    return evaluation.recall_by_class(_cells(spark, folder))


def rating_gap_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 of the rating-gap stand-in prediction."""
    return evaluation.weighted_f1(_cells(spark, folder))


def rating_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision and recall of the most frequent class, and weighted F1."""
    return evaluation.metric_report(_cells(spark, folder))


def winner_recall_vs_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each winner's share of all prepared games beside the stand-in rule's recall for it."""
    prepared = prepared_games(spark, folder)
    counts = prepared.groupBy("winner").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.select("winner", (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share_pct"))
    shares = shares.where(F.col("winner").isNotNull())
    recall = evaluation.recall_by_class(_cells(spark, folder)).select(
        F.col("class").alias("winner"), (100.0 * F.col("recall")).alias("recall_pct")
    )
    return shares.join(recall, on="winner", how="left").select(F.col("winner").alias("class"), "share_pct", "recall_pct")


def sorted_rating_gap_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation rows numbered in order of prediction, id and label."""
    rows = rating_gap_rows(spark, folder)
    return with_position(rows, ["prediction", "id", "label"]).select("position", "id", "label", "prediction")


# ---------------------------------------------------------------- DuckDB statements


def _u(salt: str) -> str:
    return f"(CAST(('0x' || substr(md5('{salt}:' || id), 1, 8)) AS BIGINT) / 4294967296.0)"


CATEGORY_DICTIONARY_SQL = f"""
WITH p AS ({PREPARED_GAMES_SQL}),
l AS (SELECT 'Target' AS column_name, Target AS value FROM p UNION ALL SELECT 'opening_eco', opening_eco FROM p),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS INTEGER) AS idx,
       CAST(n AS BIGINT) AS n
FROM c
"""

INDEX_CATEGORIES_SQL = f"""
WITH p AS ({PREPARED_GAMES_SQL}), d AS ({CATEGORY_DICTIONARY_SQL})
SELECT p.id, p.Target, CAST(dt.idx AS DOUBLE) AS Target_, p.opening_eco, CAST(de.idx AS DOUBLE) AS opening_eco_
FROM p JOIN d dt ON dt.column_name = 'Target' AND dt.value = p.Target
       JOIN d de ON de.column_name = 'opening_eco' AND de.value = p.opening_eco
"""

LABEL_CAST_SQL = f"SELECT id, Target, CAST(Target_ AS FLOAT) AS label FROM ({INDEX_CATEGORIES_SQL})"

DECODE_LABELS_SQL = f"SELECT id, Target_, Target AS name FROM ({INDEX_CATEGORIES_SQL})"

ASSEMBLE_FEATURES_SQL = f"""
WITH p AS ({PREPARED_GAMES_SQL}), d AS ({CATEGORY_DICTIONARY_SQL})
SELECT p.id, CAST(p.rated AS DOUBLE) AS rated, CAST(p.turns AS DOUBLE) AS turns,
       CAST(p.white_rating AS DOUBLE) AS white_rating, CAST(p.black_rating AS DOUBLE) AS black_rating,
       CAST(p.opening_ply AS DOUBLE) AS opening_ply, CAST(p.fix_time AS DOUBLE) AS fix_time,
       CAST(p.variable_time AS DOUBLE) AS variable_time, CAST(de.idx AS DOUBLE) AS opening_eco_,
       CAST(dt.idx AS DOUBLE) AS label
FROM p JOIN d dt ON dt.column_name = 'Target' AND dt.value = p.Target
       JOIN d de ON de.column_name = 'opening_eco' AND de.value = p.opening_eco
WHERE p.rated IS NOT NULL AND p.turns IS NOT NULL AND p.white_rating IS NOT NULL AND p.black_rating IS NOT NULL
  AND p.opening_ply IS NOT NULL AND p.fix_time IS NOT NULL AND p.variable_time IS NOT NULL
"""

STRATIFIED_SAMPLE_SQL = f"SELECT * FROM ({PREPARED_GAMES_SQL}) WHERE {_u(SPLIT_SALT)} < 0.7"

_TUPLE = ", ".join(TUPLE_COLUMNS)

EXCEPT_DISTINCT_SQL = f"""
WITH a AS ({ASSEMBLE_FEATURES_SQL})
SELECT {_TUPLE} FROM a EXCEPT SELECT {_TUPLE} FROM a WHERE {_u(SPLIT_SALT)} < 0.7
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH a AS ({ASSEMBLE_FEATURES_SQL})
SELECT 'train' AS role, {_TUPLE} FROM a WHERE {_u(SPLIT_SALT)} < 0.7
UNION ALL
SELECT 'test' AS role, * FROM ({EXCEPT_DISTINCT_SQL})
"""

CV_FOLDS_SQL = f"""
WITH a AS ({ASSEMBLE_FEATURES_SQL})
SELECT id, label, CAST(floor(5 * {_u(FOLD_SALT)}) AS INTEGER) AS fold FROM a WHERE {_u(SPLIT_SALT)} < 0.7
"""

RATING_GAP_ROWS_SQL = f"""
SELECT id, winner AS label,
       CASE WHEN abs(white_rating - black_rating) <= 10 THEN 'draw'
            WHEN white_rating > black_rating THEN 'white' ELSE 'black' END AS prediction
FROM ({PREPARED_GAMES_SQL})
WHERE winner IS NOT NULL AND white_rating IS NOT NULL AND black_rating IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH e AS ({RATING_GAP_ROWS_SQL}),
c AS (SELECT label AS v FROM e UNION SELECT prediction FROM e)
SELECT a.v AS actual, p.v AS predicted,
       CAST((SELECT count(*) FROM e WHERE e.label = a.v AND e.prediction = p.v) AS BIGINT) AS n
FROM c a, c p
"""

CONFUSION_NORMALIZED_SQL = f"""
SELECT actual, predicted,
       CASE WHEN sum(n) OVER (PARTITION BY actual) > 0 THEN n / sum(n) OVER (PARTITION BY actual) END AS share
FROM ({CONFUSION_MATRIX_SQL})
"""

ACCURACY_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM ({RATING_GAP_ROWS_SQL})
"""

_PER_CLASS_SQL = f"""
SELECT actual AS class,
       CAST(sum(n) AS BIGINT) AS support,
       CAST((SELECT sum(n) FROM ({CONFUSION_MATRIX_SQL}) x WHERE x.predicted = m.actual) AS BIGINT) AS predicted,
       CAST(sum(CASE WHEN actual = predicted THEN n ELSE 0 END) AS BIGINT) AS tp
FROM ({CONFUSION_MATRIX_SQL}) m GROUP BY actual
"""

PRECISION_BY_LABEL_SQL = f"""
SELECT class, tp, predicted, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision FROM ({_PER_CLASS_SQL})
"""

RECALL_BY_LABEL_SQL = f"""
SELECT class, tp, support, CASE WHEN support > 0 THEN tp / support END AS recall FROM ({_PER_CLASS_SQL})
"""

WEIGHTED_F1_SQL = f"""
SELECT CASE WHEN sum(support) > 0 THEN
         sum(support * CASE WHEN tp > 0 THEN 2.0 * tp / (support + predicted) ELSE 0.0 END) / sum(support) END AS weighted_f1
FROM ({_PER_CLASS_SQL})
"""

METRIC_REPORT_SQL = f"""
WITH pc AS ({_PER_CLASS_SQL}),
top AS (SELECT * FROM pc ORDER BY support DESC, class COLLATE "binary" LIMIT 1)
SELECT top.class AS metric_class,
       (SELECT sum(tp) / sum(support) FROM pc) AS accuracy,
       CASE WHEN top.predicted > 0 THEN top.tp / top.predicted ELSE 0.0 END AS precision,
       CASE WHEN top.support > 0 THEN top.tp / top.support END AS recall,
       (SELECT * FROM ({WEIGHTED_F1_SQL})) AS weighted_f1
FROM top
"""

RECALL_VS_SHARE_SQL = f"""
WITH p AS ({PREPARED_GAMES_SQL}), r AS ({RECALL_BY_LABEL_SQL})
SELECT s.winner AS class, s.share_pct, 100.0 * r.recall AS recall_pct
FROM (SELECT winner, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct FROM p GROUP BY winner) s
LEFT JOIN r ON r.class = s.winner
WHERE s.winner IS NOT NULL
"""

SORTED_PREDICTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY prediction COLLATE "binary", id COLLATE "binary", label COLLATE "binary") AS position,
       id, label, prediction
FROM ({RATING_GAP_ROWS_SQL})
"""
