"""Queries that apply the operators to whole tables; each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, written
from ..sources.tables import read_table
from . import bpe, codebooks, jaccard, licenses, mixing, near_vectors, nearest, periods, quality, sharding, surrogates, warc
from .text import word_count


def default_tokenizer() -> str:
    """Definition of the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


#: Key of the surrogates where the caller gives none; a deployment passes its own secret.
SURROGATE_KEY = b"replace this key by a secret one"


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector, by a cosine of at least 0.95."""
    return near_vectors.near_duplicates(read_table(spark, folder, "embeddings"), 0.95)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all vectors for every 50th, by inner product of components in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return nearest.top_k(vectors, vectors["vec_id"] % 50 == 0, numbers, 5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of every document, by a Jaccard similarity of at least 0.9 of 3-word shingles."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and read them back: size and digest of its payload, and what it revisits."""
    pages = read_table(spark, folder, "pages")
    path = scratch_path(spark, "archives")
    warc.write_archives(warc.with_originals(pages, pages["html"]), path)
    found = written(warc.payloads(warc.reassemble(warc.read_records(spark, path))).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("type").alias("record_type"), "refers_to",
        F.substring_index("digest", ":", -1).alias("named_digest")), "archived-pages")
    responses = found.where("record_type = 'response'").drop("named_digest")
    # A revisit has no payload: its size comes from the response with the digest that the revisit names.
    sizes = responses.groupBy("payload_digest").agg(F.first("payload_bytes").alias("payload_bytes"))
    revisits = found.where("record_type = 'revisit'").select(
        "page_id", F.col("named_digest").alias("payload_digest"), "record_type", "refers_to").join(sizes, "payload_digest", "left")
    return responses.unionByName(revisits)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and their number."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, SURROGATE_KEY)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels training never sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    ranking = quality.train(docs, labels.where(~held_out(labels["doc_id"])))
    scored = quality.score(docs, ranking)
    return scored.select("doc_id", held_out(scored["doc_id"]).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    definition = default_tokenizer()
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), definition)
    digests = encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return bpe.decode(digests, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sized = written(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    rates = mixing.choose_seeds(sized, mixing.source_rates(sized))
    return mixing.with_rates(sized, rates).select(
        "doc_id", "size", "source_size", "target", (mixing.copies() * F.col("size")).alias("taken"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with near-equal bytes in each of 8 shards."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), sharding.sort_key(docs["text"], docs["doc_id"]).alias("key"))
    return sharding.assign_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector in steps of 1/256, the error summed over its label, and a digest of the codebooks."""
    vectors = codebooks.whole_numbers(read_table(spark, folder, "embeddings"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256))).select("vec_id", "label", "numbers")
    books = codebooks.learn_codebooks(vectors)
    numbers = ",".join(str(x) for _, book in sorted(books.items()) for x in book.ravel().tolist())
    coded = written(codebooks.encode(vectors, books), "codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document: where the names stand, and the labels of all that was found."""
    found = licenses.find_templates(read_table(spark, folder, "documents"))
    names = F.filter("spans", lambda s: s["template"] < len(licenses.PHRASES))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("names", lambda s: s["start"].cast("long"))
    return found.withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined("names").alias("base_labels"), joined("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The run with the most periods in every document of ``docs``, and digests of all runs and of the collapsed text."""
    found = periods.with_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.call_function("div", F.col("best.length") * 1000, -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
