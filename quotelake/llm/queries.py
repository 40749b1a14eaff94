"""Corpus queries: each takes ``(spark, tables_dir)`` and returns a DataFrame
with one row per document or page of the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (bpe, decontaminate, divergence, extraction, merkle, passages, perplexity, quality_rules,
                           search, set_join, sharding, toxicity, warc)
from quotelake.llm.neighbours import with_previous
from quotelake.session import run_folder
from quotelake.sources.tables import table_path
from quotelake.sources.workspace import Workspace

SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, its place there, and its shard once one
    more is added.  ``size`` is the text's bytes plus one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = narrow.select(
        "*", F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return sharding.number_slots(placed, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> str:
    """The description of the default tokenizer, from ``tokenizer_dir`` or
    the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.path.abspath(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return bpe.read_description(spark, f"file://{folder}/{TOKENIZER_FILE}")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and
    of the text they decode to."""
    encoded = bpe.encode_texts(corpus_table(spark, tables_dir, "documents"), tokenizer(spark, tokenizer_dir),
                               keep=["doc_id"])
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and
    which items those passages come from."""
    found = decontaminate.find_benchmark_passages(
        corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"),
        keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def in_training_part(doc_id: Column) -> Column:
    """True for the four fifths of all documents that labels are learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; one fifth is held out from
    training, to measure the model on."""
    docs = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels").where(in_training_part(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.train(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, reads these back, and returns what
    they hold of every page: payload size and digest, and for a revisit the
    page that has its payload."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = run_folder(spark, "page-archives")
    warc.write_archives(warc.with_revisits(pages, "page_id", F.col("html")), "page_id", "url", folder)
    number = lambda field: F.regexp_extract(warc.header_field(field), r"<urn:page:(-?\d+)>", 1)
    page_of = lambda field: F.when(number(field) != "", number(field)).cast("long")
    records = warc.read_archives(spark, folder).select(
        page_of("WARC-Record-ID").alias("page_id"), warc.header_field("WARC-Type").alias("record_type"),
        page_of("WARC-Refers-To").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("own_bytes"), F.sha2("payload", 256).alias("own_digest"))
    saved = Workspace.create(spark, "page-records").persist(records, "records")
    first = saved.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("payload_bytes"),
        F.col("own_digest").alias("payload_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = saved.where("record_type = 'revisit'").join(first, "refers_to", "left").select(*columns)
    return saved.where("record_type = 'response'").select(
        "page_id", F.col("own_bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest"),
        "record_type", "refers_to").union(revisits)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last
    quarter is replaced by the beginning of the next document, and how alike
    the document is to the copy and to the next document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("key", F.xxhash64("text"))
    order = keyed.select("doc_id", "key", F.char_length("text").alias("n_chars")).distinct()
    linked = with_previous(order, ["doc_id", "key"])

    # each document sends its beginning to the one before it
    whole = keyed.join(linked, [keyed.doc_id.eqNullSafe(linked.doc_id), keyed.key == linked.key]).select(
        keyed.doc_id, keyed.key, "text", "n_chars", "previous")
    leaves = merkle.tree(F.col("text"))
    sent = whole.groupBy(F.col("previous.doc_id").alias("to_id"), F.col("previous.key").alias("to_key")).agg(
        F.first(F.struct(F.substring("text", F.lit(1), F.floor(F.col("previous.n_chars") / 4).cast("int")).alias("start"),
                         leaves.alias("leaves"))).alias("next"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.col("next.start"))
    trees = (whole.join(sent, [whole.doc_id.eqNullSafe(sent.to_id), whole.key == sent.to_key])
             .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), edited.alias("edited"),
                     leaves.alias("own"), F.col("next.leaves").alias("following"))
             .withColumn("changed", merkle.tree(F.col("edited"))))
    return trees.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        merkle.fingerprint(F.col("own")).alias("fingerprint"),
        merkle.fingerprint(F.col("changed")).alias("edited_fingerprint"),
        merkle.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        merkle.likeness(F.col("own"), F.col("following")).alias("near_next"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by nearly equal sets of three-word sequences."""
    linked = set_join.link_sets(corpus_table(spark, tables_dir, "documents"), set_join.Similarity(words=3, percent=90))
    return linked.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty or more words that an earlier document has too."""
    return passages.repeated_passages(corpus_table(spark, tables_dir, "documents"))


#: Share of a language's trusted documents that the quality filter lets pass.
TRUSTED_SHARE = 0.99
#: Most document ids that are sent to every task, about 250 MB in memory.
BROADCAST_IDS = 5_000_000
#: Words of average trusted text that every text is taken to begin with, so
#: that a short one is judged less surely.
PRIOR_WORDS = 20


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of these ids; texts are shuffled only if there
    are too many ids to send to every task."""
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of every document under a model of trusted text, and
    whether it is as low as that of nearly all trusted text in its language.
    The limits come from a fifth of the trusted documents, which the model
    has not seen.  Documents without words are kept, and so are those in
    languages without such a document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    good = corpus_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    space = Workspace.create(spark, "quality")
    model = perplexity.train(with_ids(docs, good.where(in_training_part(F.col("doc_id")))), space)
    costs = space.persist(perplexity.add_costs(docs, model), "costs")
    scored = docs.select("doc_id", "lang").join(
        costs.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    unseen = scored.join(good.where(~in_training_part(F.col("doc_id"))), "doc_id", "left_semi")
    average = unseen.agg(F.sum("cost") / F.sum("words")).first()[0] or 0.0
    value = F.exp((F.col("cost") + PRIOR_WORDS * average) / (F.col("words") + PRIOR_WORDS))
    with_value = lambda rows: rows.withColumn("perplexity", F.when(F.col("words") > 0, value))
    limits = perplexity.language_limits(with_value(unseen), TRUSTED_SHARE).withColumnRenamed("lang", "_lang")
    return (with_value(scored).join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "perplexity", "limit",
                    F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("keep")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_text(pages, keep=["page_id", "url"]).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of every source lies from the others in its
    language, and the terms that it uses more than they do."""
    return divergence.audit_sources(corpus_table(spark, tables_dir, "documents"), Workspace.create(spark, "divergence"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match the words of each benchmark item best."""
    return search.search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"),
                         Workspace.create(spark, "search"))


#: Fewest words of a document that can be kept, and the most words, in
#: percent, that may lie in repeated three-word sequences.
LEAST_WORDS, MOST_REPEATED = 50, 50


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the basic limits, and
    whether it is kept by these and by rules learned from labels.  ``rule`` is
    the number of the rule that rejects it, null if none does.  One fifth of
    the documents is held out from learning, to measure the rules on."""
    docs = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels").where(in_training_part(F.col("doc_id")))
    rules = quality_rules.train(docs, labels)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (quality_rules.add_statistics(docs, keep=["doc_id"])
            .select("doc_id", *quality_rules.COUNTS, failed.alias("base_failed"), quality_rules.rule_number(rules).alias("rule"))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
