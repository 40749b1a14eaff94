"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before has kept, as a table read
back from storage, and all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm import bpe, decontaminate, passages, toxicity
from quotelake.llm.queries import corpus_table, tokenizer
from quotelake.llm.set_join import Similarity, link_sets
from quotelake.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not; without
    labels to learn from, none."""
    model = toxicity.train(docs, corpus_table(spark, tables_dir, "labels"))
    if not len(model.features) and not model.intercept:
        return docs
    scored = toxicity.score(docs, model, column="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares at
    least 80 % of its five-word sequences, and one row of each id.  Documents
    without an id stay."""
    linked = link_sets(docs, Similarity(words=5, percent=80))
    marks = (linked.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max(F.col("doc_id") != F.col("component")).alias("_further"), F.count(F.lit(1)).alias("_rows"))
             .where("_further OR _rows > 1"))
    # the texts are shuffled once, for both the join and the numbering
    kept = docs.join(marks, "doc_id", "left").where("_further IS NULL OR NOT _further")
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return kept.withColumn("_number", number).where("_rows IS NULL OR _number = 1").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of fifty or more words that an earlier document has."""
    left = passages.without_repeats(docs)
    if "n_chars" not in docs.columns:
        return left
    length = F.coalesce(F.char_length("text").cast("long"), "n_chars")
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that hold passages of the benchmark."""
    found = decontaminate.find_benchmark_passages(
        docs.withColumn("_text", F.col("text")), corpus_table(spark, tables_dir, "benchmark"), text="_text")
    return found.where(F.size("hits") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    encoded = bpe.encode_texts(docs, tokenizer(spark), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the tokens."""
    space = Workspace.create(spark, "corpus-pipeline")
    docs = corpus_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.persist(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
