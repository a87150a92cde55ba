"""From raw documents to a training corpus: filter, clean, de-duplicate, decontaminate, tokenise.

Each stage reads what the stage before it wrote to the shared folder, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kingside.llm import bpe, decontaminate, lines, minhash, quality
from kingside.llm.tables import stored
from kingside.sources.tables import read_table

#: Documents less likely than this to be good text are dropped.
LEAST_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    named = docs.withColumnRenamed("score", "doc_score") if "score" in docs.columns else docs
    scored = quality.score(named, model).where(F.col("score") >= LEAST_QUALITY).drop("score")
    return scored.withColumnRenamed("doc_score", "score").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier line of the corpus."""
    return lines.deduplicate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.deduplicate(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark, and drop documents that consist of little else."""
    return decontaminate.decontaminate(docs, read_table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the same bytes."""
    ranks = bpe.default_rank_file()
    # Encoding and decoding in one stage would need two Python workers a core.
    decoded = bpe.decode(stored(bpe.encode(docs, ranks), "token-ids"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("round_trip", same).select(*[c for c in docs.columns if c not in ("token_ids", "round_trip")], "token_ids", "round_trip")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"corpus-stage-{number}")
    return docs
