"""The corpus operators applied to a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import (
    collocations, decontamination, fuzzy_hash, language_id, minhash, mixing, periodic_runs, personal_data, quality,
    secret_scan, simhash, token_counts, url_reputation)
from martsmith.llm.holdout import held_out
from martsmith.session import stored

SIMHASH_WORDS, SIMHASH_BITS = 4, 4
SIMILAR_WORDS, SIMILAR_PERCENT = 5, 85
TOKEN_LIMIT = 4096
#: The number of a row in the stored table of a pipeline; ids may repeat or be missing.
ROW = "corpus_row"
TOKENIZER = "piece_bpe_32k.model"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a training order that keeps sources at their target weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_slot", "mix_offset", "mix_complete")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how much of them is left after half of the text was replaced."""
    return fuzzy_hash.fingerprint_with_edits(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the common kinds."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = _of_kinds(F.col("pii"), *personal_data.BASE_KINDS)
    return found.select(
        "doc_id", *[F.size(_of_kinds(F.col("pii"), k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("pii")).alias("spans"),
        F.array_max("pii.score").alias("top_score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    filters = language_id.learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    language_id.predict_language(F.col("text"), filters).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def _quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    labels = _table(spark, data_dir, "labels")
    return quality.learn_quality(_table(spark, data_dir, "documents"), labels.filter(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, as learned from labels of four fifths of them."""
    model = _quality_model(spark, data_dir)
    return (
        _table(spark, data_dir, "documents")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                quality.quality_score(F.col("text"), model).alias("score"))
        .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, of which ones, and how many of their words."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by URL rules and the reputation of its host."""
    return url_reputation.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and in tokens, and whether it is over the limit."""
    tokens = token_counts.count_tokens(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return (
        _table(spark, data_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts of the common kinds."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    base = _of_kinds(F.col("secrets"), *secret_scan.BASE_KINDS)
    return found.select(
        "doc_id", *[F.size(_of_kinds(F.col("secrets"), k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, and the one of each to keep."""
    found = minhash.similar_documents(_table(spark, data_dir, "documents"), SIMILAR_WORDS, SIMILAR_PERCENT)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.find_periodic_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("before"), (-r["period"]).alias("short"), r["length"].alias("length"))))
    period = -F.col("most.short")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.before")).alias("start"), "most.length",
        period.alias("period"), F.floor(1000 * F.col("most.length") / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


# Stages of a corpus pipeline: each takes (spark, docs, folder) and returns documents.
# The first numbers the rows, and the last drops the numbers.


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with stored row numbers, those of an earlier stage if there are any."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    model = _quality_model(spark, data_dir)
    return docs.filter(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD).withColumn(
        ROW, F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and only one row of it."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows, SIMHASH_WORDS, SIMHASH_BITS, doc_id=ROW).select(
        F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    extra = groups.join(groups.groupBy("component_id").agg(first.alias(ROW)).select(ROW), ROW, "left_anti").select(ROW)
    return rows.join(extra, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = _numbered(docs)
    found = decontamination.contamination(rows, _table(spark, data_dir, "benchmark"), doc_id=ROW)
    return rows.join(found.filter("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and bring ``n_chars`` up to date."""
    n_chars = F.when(F.col("n_chars").isNotNull() & F.col("text").isNotNull(), F.length("text")).cast("long")
    return personal_data.mask_personal_data(docs).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put documents in an order that keeps sources at their target weights."""
    return mixing.mix_sources(docs.drop(ROW)).orderBy("mix_slot", "mix_offset")
