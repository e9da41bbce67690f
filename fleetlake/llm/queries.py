"""Corpus reports over a folder of tables, each a thin layer over one operator of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bytepairs, decontamination, language, licenses, packing, pagetext, privacy, quality, simhash, toxicity, urls


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), packing.vocabulary_file())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = pagetext.extract(table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, one row per document and question."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def held_out() -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, by a network trained on four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    network = language.train(docs.where(~held_out()))
    return language.identify(docs, network).withColumn("held_out", held_out()).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by its path template."""
    return urls.judge(table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, by a model trained on four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.train(docs.where(~held_out()), table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data, and of words that reveal it, in each document."""
    found = privacy.find_personal_data(table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, privacy.KINDS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("spans", "terms"))).alias("spans"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of each document, and digests of its ids and of the bytes they decode to."""
    tokens = bytepairs.read_tokens(bytepairs.rank_file())
    encoded = table(spark, tables_dir, "documents").select("doc_id", bytepairs.encode(F.col("text"), tokens).alias("ids"))
    decoded = encoded.withColumn("decoded", bytepairs.decode(F.col("ids"), tokens))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
