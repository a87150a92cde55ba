"""The operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kingside.llm import alignment, bpe, decontaminate, embeddings, fingerprints, licenses, lines, minhash, passages, quality, toxicity, warc
from kingside.session import new_output_dir
from kingside.sources.tables import read_table


def _remainder(n: int) -> Column:
    """crc32 of the document id as text, modulo n: a split that never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text decoded from them."""
    ranks = bpe.default_rank_file()
    encoded = bpe.encode(read_table(spark, folder, "documents"), ranks, keep=["doc_id"])
    decoded = bpe.decode(encoded, ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontaminate.find_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = decontaminate.words_in("spans")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "longest",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names, and where the main notices stand."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "permitted",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text; a fifth of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit(docs, read_table(spark, folder, "labels").where(_remainder(5) != 0))
    return _decided(quality.score(docs, model, ["doc_id"]), _remainder(5) == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; a quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(_remainder(4) != 2))
    return _decided(toxicity.score(docs, model, ["doc_id"]), _remainder(4) == 2)


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a de-duplicated web archive, read back from the files."""
    full, lean = new_output_dir(spark, "pages-warc"), new_output_dir(spark, "pages-warc-deduplicated")
    pages = read_table(spark, folder, "pages")
    warc.archive(pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), full)
    warc.deduplicate(spark, full, lean)
    return warc.resolve(warc.read_archive(spark, lean)).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, by pairs of consecutive words."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), width=2)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, exactly or nearly."""
    docs = read_table(spark, folder, "documents")
    repeats = F.when(F.col("repeats"), F.col("line"))
    found = lines.repeated_lines(docs).groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_set(repeats)).alias("repeated_lines"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(F.coalesce("repeated_lines", F.array())).cast("long").alias("n_repeated"), "repeated_lines"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, to see how well they tell copies from strangers."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's group of near copies among the vectors of its label."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers meet in each document, and how usual these meetings are in the corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.link_statistics(read_table(spark, folder, "documents"), *paths)
