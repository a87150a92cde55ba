"""Category dictionaries, index encoding and model-input assembly.

A dictionary maps each distinct non-NULL value of a column to an index, most
frequent first (ties by value in code-point order). It is computed as a
distributed aggregation; only its labels reach the
driver to build Spark ML ``StringIndexerModel`` stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kingside.schema import FEATURE_SLOTS

def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, idx, n): each column counted on its own, NULL left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value", (F.row_number().over(order) - 1).cast("int").alias("idx"), "n")


def dictionary_labels(dictionary: DataFrame, column: str) -> list[str]:
    """The labels of one column's dictionary in index order."""
    entries = dictionary.where(F.col("column_name") == column)
    return [r["value"] for r in entries.orderBy("idx").select("value").toLocalIterator()]


def fit_indexer(
    df: DataFrame,
    columns: Sequence[str],
    suffix: str = "_",
    handle_invalid: str = "skip",
) -> tuple[PipelineModel, DataFrame, list[list[str]]]:
    """A model that indexes ``columns`` (outputs ``<column><suffix>``), its dictionary table
    and the labels of each column in index order.

    With ``handle_invalid='skip'`` the model drops rows whose value is NULL or
    unseen, as the training data preparation requires.
    """
    dictionary = category_dictionary(df, columns).persist()
    labels = [dictionary_labels(dictionary, c) for c in columns]
    # One indexer a column: an indexer of several pads the shorter label lists with NULLs, and no file can hold that schema.
    indexers = [
        StringIndexerModel.from_labels(found, inputCol=c, outputCol=f"{c}{suffix}", handleInvalid=handle_invalid)
        for c, found in zip(columns, labels)
    ]
    return PipelineModel(indexers), dictionary, labels


def index_categories(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the fitted dictionaries: index columns (doubles, nominal metadata) added."""
    return model.transform(df)


def decode(df: DataFrame, index_col: str, labels: Sequence[str], name: str = "name") -> DataFrame:
    """Turn class indices back into names with the fitted labels, never a fixed list."""
    return IndexToString(inputCol=index_col, outputCol=name, labels=list(labels)).transform(df)


def slot_columns(slots: Sequence[str] = FEATURE_SLOTS) -> list:
    """The model input slots as doubles (booleans become 1.0 / 0.0), metadata kept."""
    out = []
    for s in slots:
        c = F.col(s)
        out.append(c if s.endswith("_") else c.cast("double").alias(s))
    return out


def assemble_slots(
    df: DataFrame,
    label: str,
    key: str | None = "id",
    slots: Sequence[str] = FEATURE_SLOTS,
    label_name: str = "label",
) -> DataFrame:
    """One column per model-input slot (doubles) and the label; rows with a NULL slot or label left out.

    Values are neither scaled nor clipped.
    """
    keep = [key] if key else []
    out = df.select(*keep, *slot_columns(slots), F.col(label).alias(label_name))
    return out.dropna(subset=[*slots, label_name])


def nominal_metadata(name: str, labels: Sequence[str]) -> dict:
    """Spark ML attribute metadata marking a double column as categorical with these values."""
    return {"ml_attr": {"name": name, "type": "nominal", "vals": list(labels)}}
