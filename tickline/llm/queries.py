"""The corpus jobs with production settings, each over its whole table in the folder it is given."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import jaccard_join, line_dedup, merkle, mixing, multi_index, packing, secret_scan, simhash, topk, toxicity, url_filter, whitening

# How often the most repeated source may be read while the least repeated is read once.
MAX_REPEATS = 2.0
# URL rules: a host with its subdomains, and the start of the path.
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that an earlier document has, and how many lines it lost."""
    return line_dedup.drop_repeated_chunks(documents(spark, folder)).select("doc_id", "text", "removed_lines")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all tokenized documents in sequences of up to 1,024 tokens, each with its ids' checksum."""
    pieces = packing.pack_documents(documents(spark, folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth of the ids."""
    held_out = lambda doc_id: F.crc32(doc_id.cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_documents(documents(spark, folder), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, from shingles of four words and up to four differing bits."""
    groups = simhash.near_duplicates(documents(spark, folder), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to read for balanced sources, small ones up to twice, with each one's pass and place in the mix."""
    mixed = mixing.mix_sources(documents(spark, folder), max_repeats=MAX_REPEATS)
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_weight")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return topk.top_products(table, F.col("vec_id") % 20 == 0, k=20)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return multi_index.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their spans' digest, and all spans as text."""
    found = secret_scan.find_secrets(documents(spark, folder))
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    judged = url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), ALLOWED, BLOCKED)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle tree of the whole table, and whether a proof finds the changes made to a third of them.

    The change is small: A-Z become lower case in the copy that is checked.
    """
    text, ascii_only = F.col("text"), F.octet_length("text") == F.char_length("text")
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, changed = merkle.row_digest(*fields, text), F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents(spark, folder).select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, merkle.row_digest(*fields, lowered)).alias("copy"))
    proved = merkle.prove(leaves, "doc_id", "lang", "leaf")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    root = merkle.folded(F.coalesce("copy", "leaf"), F.col("steps"))
    checked = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all of them, scaled to unit variance: one row per component."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    rows = whitening.whiten(table, wanted=32)
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return rows.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error"
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of every document; groups are linked by shingle sets that agree in 80 % or more."""
    found = jaccard_join.similar_documents(documents(spark, folder), shingle=5, percent=80)
    return found.select("doc_id", "n_shingles", "component_id")
