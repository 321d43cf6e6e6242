"""Each operator applied to the whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    embedding_dedup, fingerprints, hard_negatives, html_text, importance, license_scan, mixing, neighbours, ngram_join,
    packing, personal_data, secret_scan, toxicity, url_rules,
)
from keyflow.sources.tables import read_table

#: Domains blocked or allowed whatever the labels say.
URL_POLICY = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the domain policy, else by rules mined from document labels.

    The last number in a page's path is the id of its document, whose labels say whether the URL is
    bad: of low quality, or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    document = F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d{1,18})[^/\d]*/?$", 1).try_cast("long")
    labels = read_table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    labelled = pages.withColumn("doc_id", document).join(labels, "doc_id").select("url", "bad")
    return url_rules.judge_urls(pages, labelled, URL_POLICY).drop("url")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more, and the one kept of each."""
    return embedding_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens, with a checksum of each piece."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), packing.read_vocabulary())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices inside all documents."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    return mixing.plan_mix(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts share three quarters of their five-word shingles."""
    return ngram_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def fingerprint_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the last quarter of a text by the beginning of the next document, by id; the
    last document's next is the first. ``near_next`` compares a document with that next one.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        before = None
        for batch in batches:
            rows = []
            for doc, text, block, lent in zip(*(batch.column(c) for c in ("doc_id", "text", "_block", "_lent"))):
                doc, text, block = doc.as_py(), text.as_py() or "", block.as_py()
                own = fingerprints.fingerprint(text)
                if before and before[2] == block:
                    rows.append(_edit(*before[:2], before[3], text, own))
                before = None if lent.as_py() else (doc, text, block, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return (
        neighbours.ordered_blocks(docs, "doc_id", parts)
        .repartition("_block").sortWithinPartitions("_block", "_lent", "doc_id")
        .mapInArrow(work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )


def _edit(doc: int, text: str, own: str, following: str, next_own: str) -> tuple:
    cut = len(text) // 4
    edited = text[: len(text) - cut] + following[:cut]
    after = fingerprints.fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc, len(text), digest, own, after, fingerprints.likeness(own, after), fingerprints.likeness(own, next_own)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, whose labels no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.fit(toxicity.training_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).drop("text").withColumn("held_out", held_out(F.col("doc_id")))


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each kind and a checksum of the pattern spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    field = personal_data.fit(personal_data.training_sample(docs))
    return _span_columns(personal_data.find_personal_data(docs, field), personal_data.KINDS)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark texts."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a checksum of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    formats = secret_scan.Formats(secret_scan.example_credentials(docs))
    return _span_columns(secret_scan.find_secrets(docs, formats), secret_scan.KINDS)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of the labels moved on by one."""
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
